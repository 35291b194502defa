-- uses: requests
SELECT account, operation_name, status_code, status_text, count(*) AS requests,
       count(*) / max(total) AS operation_share, count(DISTINCT caller_host) AS callers,
       min(request_time) AS first_seen, max(request_time) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY account, operation_name) AS total FROM requests)
WHERE status_code >= 400 OR status_code IS NULL
GROUP BY ALL
