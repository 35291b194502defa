-- uses: requests
SELECT account, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS requests, count(*) FILTER (status_code = 503) AS throttled
FROM (SELECT *, date_trunc('minute', request_time) - to_minutes(unnest(range(5))) AS window_start FROM requests)
WHERE arrived_at <= request_time + INTERVAL 15 MINUTE
GROUP BY account, window_start
HAVING count(*) >= 10 AND throttled * 5 >= count(*)
