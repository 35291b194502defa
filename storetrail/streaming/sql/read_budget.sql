-- uses: requests
WITH reads AS (
    SELECT *, request_time::DATE AS request_date,
           sum(response_body_size) OVER (PARTITION BY account, request_time::DATE ORDER BY arrived_at) AS so_far
    FROM requests
    WHERE category = 'read' AND request_time IS NOT NULL AND response_body_size > 0
)
SELECT account, request_date, sum(response_body_size)::BIGINT AS read_bytes,
       min(arrived_at) FILTER (so_far >= 1073741824) AS crossed_at
FROM reads
GROUP BY ALL
