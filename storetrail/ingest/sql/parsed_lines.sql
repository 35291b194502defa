-- Every line that is not blank as a log row, after the struct "line" that it came from.
-- uses: layout_lines
WITH fields AS (
    SELECT line,
           document ->> '$.time' AS "time",
           document ->> '$.callerIpAddress' AS callerIpAddress,
           document ->> '$.correlationId' AS correlationId,
           (document -> '$.durationMs')::VARCHAR AS durationMs,
           document ->> '$.operationName' AS operationName,
           document ->> '$.operationVersion' AS operationVersion,
           document ->> '$.properties.clientRequestId' AS clientRequestId,
           CASE WHEN category <> 'delete' THEN document ->> '$.properties.conditionsUsed' END AS conditionsUsed,
           CASE WHEN category = 'read' THEN document ->> '$.properties.downloadRange' END AS downloadRange,
           document ->> '$.properties.etag' AS etag,
           CASE WHEN category = 'read'
                THEN (document -> '$.properties.responseBodySize')::VARCHAR END AS responseBodySize,
           (document -> '$.properties.serverLatencyMs')::VARCHAR AS serverLatencyMs,
           document ->> '$.properties.userAgentHeader' AS userAgentHeader,
           document ->> '$.protocol' AS protocol,
           (document -> '$.statusCode')::VARCHAR AS statusCode,
           document ->> '$.statusText' AS statusText,
           document ->> '$.uri' AS uri
    FROM layout_lines AS line
    WHERE regexp_matches(line_text, '\S')
), typed AS (
    SELECT * REPLACE (
               try_cast(trim(regexp_extract(durationMs, '^(-?\d+(\.0+)?|"\d+")$'), '"') AS BIGINT) AS durationMs,
               try_cast(trim(regexp_extract(statusCode, '^(-?\d+(\.0+)?|"\d+")$'), '"') AS BIGINT) AS statusCode,
               try_cast(trim(regexp_extract(responseBodySize, '^(-?\d+(\.0+)?|"\d+")$'), '"') AS BIGINT)
                   AS responseBodySize,
               try_cast(trim(regexp_extract(serverLatencyMs, '^(-?\d+(\.0+)?|"\d+")$'), '"') AS BIGINT)
                   AS serverLatencyMs),
           CASE WHEN regexp_full_match("time", '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast(regexp_replace("time", '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)))
           END AS "timestamp"
    FROM fields
)
SELECT *,
       regexp_extract(downloadRange, 'bytes=(\d+)-(\d+)', 1) AS rangeStart,
       regexp_extract(downloadRange, 'bytes=(\d+)-(\d+)', 2) AS rangeEnd,
       year("timestamp")::INT AS "year", month("timestamp")::INT AS "month",
       day("timestamp")::INT AS "day", hour("timestamp")::INT AS "hour"
FROM typed
