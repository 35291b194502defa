-- uses: requests
SELECT account, category, date_trunc('hour', request_time) AS hour_start,
       count(*) FILTER (NOT late) AS requests,
       count(*) FILTER (NOT late AND status_code >= 400) AS failed,
       coalesce(sum(bytes_read) FILTER (NOT late), 0)::BIGINT AS read_bytes,
       count(*) FILTER (late) AS late_requests
FROM (SELECT *, arrived_at > request_time + INTERVAL 2 HOUR AS late FROM requests)
WHERE request_time IS NOT NULL
GROUP BY ALL
