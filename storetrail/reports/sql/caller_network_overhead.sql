-- uses: requests
SELECT account, caller_host, count(*) AS requests,
       list_sort(list(server_latency_ms))[(count(*) + 1) // 2] AS median_server_ms,
       list_sort(list(duration_ms - server_latency_ms))[(count(*) + 1) // 2] AS median_network_ms,
       sum(duration_ms - server_latency_ms) / nullif(sum(duration_ms), 0) AS network_share
FROM requests
WHERE caller_host IS NOT NULL AND ok AND duration_ms >= server_latency_ms AND server_latency_ms >= 0
GROUP BY ALL
