-- uses: requests
SELECT account, operation_name,
       count(*) FILTER (NOT later) AS requests_before,
       count(*) FILTER (later) AS requests_after,
       (requests_after - requests_before) / nullif(requests_before, 0) AS growth,
       count(DISTINCT caller_host) - count(DISTINCT caller_host) FILTER (NOT later) AS new_callers,
       count(DISTINCT caller_host) - count(DISTINCT caller_host) FILTER (later) AS lost_callers
FROM (SELECT *, request_time >= TIMESTAMP '2024-12-23' AS later FROM requests)
WHERE request_time >= TIMESTAMP '2024-12-16' AND request_time < TIMESTAMP '2024-12-30'
GROUP BY account, operation_name
