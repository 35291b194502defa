-- uses: requests
SELECT account, correlation_id, arrived_at, request_time, operation_name, status_code, uri
FROM requests
WHERE correlation_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account, correlation_id
    ORDER BY arrived_at, request_time NULLS FIRST, operation_name NULLS FIRST,
             status_code NULLS FIRST, uri NULLS FIRST) = 1
