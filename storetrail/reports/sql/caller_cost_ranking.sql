-- uses: priced_requests
SELECT share_name, caller_host, requests, units / 1073741824e10 AS cost, row_number() OVER w AS cost_rank,
       sum(units) OVER w / nullif(sum(units) OVER (PARTITION BY share_name), 0) AS cumulative_share
FROM (
    SELECT share_name, caller_host, count(*) AS requests, sum(request_units + transfer_units) AS units
    FROM priced_requests GROUP BY ALL
)
WINDOW w AS (PARTITION BY share_name ORDER BY units DESC, caller_host NULLS LAST)
