-- uses: requests
WITH calls AS (
    SELECT DISTINCT account, caller_host, object_path, request_time, operation_name FROM requests
), steps AS (
    SELECT account, lag(operation_name) OVER w AS from_operation, operation_name AS to_operation,
           request_time <= lag(request_time) OVER w + INTERVAL 60 SECOND AS is_near
    FROM calls
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY account, caller_host, object_path ORDER BY request_time, operation_name)
)
SELECT account, from_operation, to_operation, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY account, from_operation) AS probability
FROM steps
WHERE is_near
GROUP BY account, from_operation, to_operation
