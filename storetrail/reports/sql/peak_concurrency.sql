-- uses: requests
WITH edges AS (
    SELECT account, request_time, unnest([1, -1]) AS change,
           epoch_us(request_time) + unnest([0, duration_ms::HUGEINT * 1000]) AS moment
    FROM requests WHERE request_time IS NOT NULL AND duration_ms > 0
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY account ORDER BY moment) AS in_flight FROM edges
)
SELECT account, request_time::DATE AS request_date, max(in_flight)::BIGINT AS peak_in_flight,
       first(request_time ORDER BY in_flight DESC, request_time) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
