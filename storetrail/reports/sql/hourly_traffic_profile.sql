-- uses: requests
SELECT * EXCLUDE (durations),
       durations[(len(durations) * 50 + 99) // 100] AS p50_ms,
       durations[(len(durations) * 95 + 99) // 100] AS p95_ms,
       durations[(len(durations) * 99 + 99) // 100] AS p99_ms
FROM (
    SELECT account, date_trunc('hour', request_time) AS hour_start, operation_name,
           count(*) AS requests,
           count(*) FILTER (status_code >= 400) AS failed,
           count(*) FILTER (status_code >= 400) / count(*) AS error_share,
           sum(bytes_read)::BIGINT AS read_bytes,
           list(duration_ms ORDER BY duration_ms) FILTER (duration_ms IS NOT NULL) AS durations
    FROM requests
    GROUP BY ALL
)
