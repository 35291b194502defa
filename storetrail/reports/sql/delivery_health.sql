-- uses: requests
SELECT share_name, arrived_at::DATE AS arrival_date,
       count(*) AS deliveries,
       count(*) FILTER (request_time IS NULL) AS untimed,
       count(*) FILTER (correlation_id IS NOT NULL AND delivery_no > 1) AS redelivered,
       count(*) FILTER (arrived_at > request_time + INTERVAL 15 MINUTE) AS late,
       floor(max(epoch_us(arrived_at) - epoch_us(request_time)) / 1000000)::BIGINT AS max_lag_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY account, correlation_id ORDER BY arrived_at, share_name) AS delivery_no
    FROM requests
)
GROUP BY ALL
