-- uses: requests
WITH rates AS (
    SELECT account, request_time,
           count(*) OVER (w RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS per_second,
           count(*) OVER (w RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS per_minute
    FROM requests
    WHERE request_time IS NOT NULL
    WINDOW w AS (PARTITION BY account ORDER BY epoch_us(request_time))
)
SELECT account, request_time::DATE AS request_date, count(*) AS requests,
       max(per_second) AS peak_per_second, max(per_minute) AS peak_per_minute,
       first(request_time ORDER BY per_minute DESC, request_time) AS peak_minute_end
FROM rates
GROUP BY ALL
