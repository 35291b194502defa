-- uses: requests
WITH flagged AS (
    SELECT *, translate(protocol, 'htp', 'HTP') = 'HTTP' AS is_plain,
           regexp_full_match(operation_version, '\d{4}-\d\d-\d\d') AND operation_version < '2019-12-12' AS is_old
    FROM requests WHERE caller_host IS NOT NULL
), dated AS (
    SELECT *, max(request_time) FILTER (is_plain OR is_old) OVER (PARTITION BY account, caller_host) AS latest
    FROM flagged
)
SELECT account, caller_host, count(*) AS requests,
       count(*) FILTER (is_plain) AS plain_requests, count(*) FILTER (is_old) AS old_requests,
       max(latest) AS last_seen,
       max(user_agent_header) FILTER ((is_plain OR is_old) AND request_time = latest) AS last_agent
FROM dated
GROUP BY account, caller_host
HAVING bool_or(is_plain OR is_old)
