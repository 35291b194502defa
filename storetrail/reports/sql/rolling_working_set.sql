-- uses: requests
WITH reads AS (
    SELECT DISTINCT account, object_path, request_time::DATE AS read_on,
           min(request_time::DATE) OVER (PARTITION BY account, object_path) AS first_read_on
    FROM requests
    WHERE operation_name IN ('ReadFile', 'GetBlob') AND ok AND object_path IS NOT NULL AND request_time IS NOT NULL
)
SELECT account, request_date,
       count(DISTINCT object_path) FILTER (read_on = request_date) AS objects_1d,
       count(DISTINCT object_path) FILTER (read_on BETWEEN request_date - 6 AND request_date) AS objects_7d,
       count(DISTINCT object_path) FILTER (first_read_on = request_date) AS new_objects
FROM (SELECT *, DATE '2024-12-16' + unnest(range(14))::INT AS request_date FROM reads)
GROUP BY ALL
