-- uses: requests
SELECT account, caller_host, client_request_id, count(DISTINCT correlation_id) AS attempts,
       min(request_time) AS first_at, max(request_time) AS last_at,
       first(status_code ORDER BY request_time DESC, status_code DESC NULLS LAST) AS final_status,
       coalesce(final_status BETWEEN 200 AND 399, false) AS recovered
FROM requests
WHERE caller_host IS NOT NULL AND correlation_id IS NOT NULL AND request_time IS NOT NULL
  AND trim(client_request_id, '0-') <> ''
GROUP BY account, caller_host, client_request_id
HAVING attempts >= 2
