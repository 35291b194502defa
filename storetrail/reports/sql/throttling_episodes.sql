-- uses: requests
WITH minutes AS (
    SELECT account, clock, clock - to_minutes(row_number() OVER (PARTITION BY account ORDER BY clock)) AS run
    FROM (SELECT DISTINCT account, date_trunc('minute', request_time) AS clock FROM requests WHERE status_code = 503)
    WHERE clock IS NOT NULL
), episodes AS (
    SELECT account, min(clock) AS started_at, max(clock) + INTERVAL 1 MINUTE AS ended_at
    FROM minutes GROUP BY account, run
), inside AS (
    SELECT *, count(*) OVER (PARTITION BY account, started_at, caller_host) AS calls
    FROM episodes JOIN requests USING (account)
    WHERE request_time >= started_at AND request_time < ended_at
)
SELECT account, started_at, ended_at, count(*) AS requests, count(*) FILTER (status_code = 503) AS throttled,
       first(caller_host ORDER BY calls DESC, caller_host) FILTER (caller_host IS NOT NULL) AS top_caller
FROM inside
GROUP BY ALL
