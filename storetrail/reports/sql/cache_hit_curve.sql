-- uses: requests
WITH downloads AS (
    SELECT account, object_path, etag, download_range, request_time, coalesce(max(response_body_size), 0) AS size
    FROM requests
    WHERE operation_name IN ('ReadFile', 'GetBlob') AND ok
      AND object_path IS NOT NULL AND etag IS NOT NULL AND request_time IS NOT NULL
    GROUP BY account, object_path, etag, download_range, request_time, correlation_id, caller_ip_address
), reads AS (
    SELECT account, size,
           epoch_us(request_time) - lag(epoch_us(request_time)) OVER (
               PARTITION BY account, object_path, etag, download_range ORDER BY request_time, size DESC) AS pause
    FROM downloads
)
SELECT account, keep_minutes, count(*) AS reads,
       count(*) FILTER (pause <= keep_minutes::BIGINT * 60000000) AS hits,
       coalesce(sum(size) FILTER (pause <= keep_minutes::BIGINT * 60000000), 0)::BIGINT AS hit_bytes,
       hits / count(*) AS hit_share
FROM (SELECT *, unnest([1, 5, 15, 60, 360, 1440]) AS keep_minutes FROM reads)
GROUP BY account, keep_minutes
