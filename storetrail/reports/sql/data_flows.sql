-- uses: requests
SELECT DISTINCT r.account || r.dataset AS source, w.account || w.dataset AS target
FROM requests r JOIN requests w USING (caller_host)
WHERE r.ok AND r.operation_name IN ('ReadFile', 'GetBlob')
  AND w.ok AND w.operation_name IN ('FlushFile', 'PutBlob')
  AND w.request_time BETWEEN r.request_time AND r.request_time + INTERVAL 10 MINUTE
  AND source <> target
