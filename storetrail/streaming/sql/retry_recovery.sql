-- uses: requests
WITH used AS (
    SELECT * FROM requests
    WHERE caller_host IS NOT NULL AND arrived_at <= request_time + INTERVAL 15 MINUTE
      AND trim(client_request_id, '0-') <> ''
)
SELECT f.account, f.caller_host, f.client_request_id, f.request_time AS failed_at, min(s.request_time) AS recovered_at
FROM used f
LEFT JOIN used s
    ON f.account = s.account AND f.caller_host = s.caller_host AND f.client_request_id = s.client_request_id
   AND s.status_code BETWEEN 200 AND 399
   AND s.request_time > f.request_time AND s.request_time <= f.request_time + INTERVAL 5 MINUTE
WHERE f.status_code >= 500
GROUP BY ALL
