-- uses: requests
WITH marked AS (
    SELECT *, request_time > lag(request_time) OVER (PARTITION BY account, caller_host ORDER BY request_time)
                             + INTERVAL 10 MINUTE AS opens
    FROM requests WHERE caller_host IS NOT NULL AND request_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account, caller_host ORDER BY request_time) AS session_no
    FROM marked
)
SELECT account, caller_host, min(request_time) AS started_at, max(request_time) AS ended_at, count(*) AS requests,
       count(*) FILTER (status_code >= 400) AS failed, sum(bytes_read)::BIGINT AS read_bytes
FROM numbered
GROUP BY account, caller_host, session_no
