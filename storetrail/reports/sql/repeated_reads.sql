-- uses: requests
WITH reads AS (
    SELECT account, caller_host, coalesce(max(response_body_size), 0) AS size,
           request_time <= INTERVAL 5 MINUTE + lag(request_time) OVER (
               PARTITION BY account, caller_host, object_path, etag, download_range ORDER BY request_time) AS is_repeat
    FROM requests
    WHERE operation_name IN ('ReadFile', 'GetBlob') AND ok AND caller_host IS NOT NULL
      AND object_path IS NOT NULL AND etag IS NOT NULL AND request_time IS NOT NULL
    GROUP BY account, caller_host, object_path, etag, download_range, request_time
)
SELECT account, caller_host, count(*) AS reads, count(*) FILTER (is_repeat) AS repeats,
       coalesce(sum(size) FILTER (is_repeat), 0)::BIGINT AS repeat_bytes
FROM reads
GROUP BY ALL
