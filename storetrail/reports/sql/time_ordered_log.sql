-- uses: requests
SELECT row_number() OVER (
           ORDER BY request_time NULLS FIRST, correlation_id NULLS FIRST, account, operation_name NULLS FIRST
       ) AS row_position,
       request_time, correlation_id, account, operation_name
FROM requests
