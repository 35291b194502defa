-- uses: requests
WITH writes AS (
    SELECT account, object_path, caller_host, epoch_us(request_time) AS began,
           epoch_us(request_time) + max(duration_ms)::HUGEINT * 1000 AS ended
    FROM requests
    WHERE category = 'write' AND duration_ms > 0
    GROUP BY account, object_path, caller_host, request_time
)
SELECT account, object_path, a.caller_host AS caller_a, b.caller_host AS caller_b, count(*) AS clashes,
       make_timestamp(min(greatest(a.began, b.began))) AS first_clash_at
FROM writes a JOIN writes b USING (account, object_path)
WHERE a.caller_host < b.caller_host AND a.began < b.ended AND b.began < a.ended
GROUP BY ALL
