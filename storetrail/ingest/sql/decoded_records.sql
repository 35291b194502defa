-- uses: parsed_lines
SELECT correlationId AS correlation_id, line.share_name, line.account, line.category,
       make_timestamp(epoch_us(line.appended_at)) AS arrived_at, "timestamp" AS request_time,
       callerIpAddress AS caller_ip_address, durationMs AS duration_ms,
       operationName AS operation_name, operationVersion AS operation_version,
       protocol, statusCode AS status_code, statusText AS status_text, uri,
       clientRequestId AS client_request_id,
       line.document ->> '$.properties.conditionsUsed' AS conditions_used,
       line.document ->> '$.properties.downloadRange' AS download_range,
       etag,
       try_cast(trim(regexp_extract((line.document -> '$.properties.requestBodySize')::VARCHAR,
                                    '^(-?\d+(\.0+)?|"\d+")$'), '"') AS BIGINT) AS request_body_size,
       try_cast(trim(regexp_extract((line.document -> '$.properties.responseBodySize')::VARCHAR,
                                    '^(-?\d+(\.0+)?|"\d+")$'), '"') AS BIGINT) AS response_body_size,
       serverLatencyMs AS server_latency_ms, userAgentHeader AS user_agent_header
FROM parsed_lines
WHERE line.document IS NOT NULL
