-- uses: requests
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY account, caller_host, operation_name) AS calls
    FROM requests WHERE caller_host IS NOT NULL
)
SELECT account,
       row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, caller_host)::INT AS caller_rank,
       caller_host, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY account) AS request_share,
       sum(bytes_read)::BIGINT AS read_bytes,
       first(operation_name ORDER BY calls DESC, operation_name) FILTER (operation_name IS NOT NULL) AS main_operation
FROM counted
GROUP BY account, caller_host
QUALIFY caller_rank <= 10
