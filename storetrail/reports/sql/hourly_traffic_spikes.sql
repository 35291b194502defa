-- uses: requests
WITH hours AS (
    SELECT account, unnest(range(TIMESTAMP '2024-12-16', TIMESTAMP '2024-12-30', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT account FROM requests)
), counts AS (
    SELECT h.account, hour_start, count(request_time) AS requests
    FROM hours h LEFT JOIN requests r ON h.account = r.account AND hour_start = date_trunc('hour', request_time)
    GROUP BY ALL
)
SELECT *, avg(requests) OVER w AS baseline_mean, stddev_pop(requests) OVER w AS baseline_stddev
FROM counts
WINDOW w AS (PARTITION BY account ORDER BY hour_start ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 72 AND requests >= 20 AND requests > baseline_mean + 3 * baseline_stddev
