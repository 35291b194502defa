-- uses: parsed_lines
WITH measured AS (
    SELECT *, line.share_name, line.account, date_trunc('hour', "timestamp") AS hour_start,
           try_cast(rangeStart AS BIGINT) AS first_byte, try_cast(rangeEnd AS BIGINT) AS last_byte,
           CASE WHEN first_byte <= last_byte AND last_byte < 1000000000000000
                THEN last_byte - first_byte + 1 END AS size,
           count("timestamp") OVER (PARTITION BY line.share_name, line.account, hour_start) AS in_hour
    FROM parsed_lines
)
SELECT share_name, account, count(*) AS requests, coalesce(sum(responseBodySize), 0)::BIGINT AS read_bytes,
       count(*) FILTER (line.category = 'read') / count(*) AS read_share,
       count(*) FILTER (statusCode >= 400) / count(*) AS failed_share,
       count(*) FILTER (statusCode = 503) / count(*) AS throttled_share,
       count(*) FILTER (size < 65536) / nullif(count(size), 0) AS small_read_share,
       count(*) FILTER (operationName = 'AppendFile') / nullif(count(*) FILTER (operationName = 'FlushFile'), 0)
           AS appends_per_flush,
       first(hour_start ORDER BY in_hour DESC, hour_start) AS busiest_hour
FROM measured
GROUP BY ALL
