-- uses: requests
SELECT CASE grouping(share_name, account, request_date)
            WHEN 0 THEN 'day' WHEN 1 THEN 'account' WHEN 3 THEN 'share' ELSE 'total' END AS rollup_level,
       share_name, account, request_date,
       count(*) AS requests, count(DISTINCT caller_host) AS callers, sum(bytes_read)::BIGINT AS read_bytes,
       coalesce(sum(request_body_size) FILTER (category = 'write'), 0)::BIGINT AS written_bytes
FROM (SELECT *, request_time::DATE AS request_date FROM requests)
GROUP BY ROLLUP (share_name, account, request_date)
HAVING count(*) > 0
