-- uses: requests
WITH lookups AS (
    SELECT DISTINCT account, caller_host, object_path, request_time, ok
    FROM requests WHERE category = 'read' AND (ok OR status_code = 404)
), numbered AS (
    SELECT *, count(*) FILTER (ok) OVER (
               PARTITION BY account, caller_host, object_path ORDER BY request_time, ok
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_hits
    FROM lookups
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT account, caller_host, object_path,
       min(request_time) FILTER (NOT ok) AS first_miss_at, max(request_time) FILTER (NOT ok) AS last_miss_at,
       count(*) FILTER (NOT ok) AS misses, min(request_time) FILTER (ok) AS found_at
FROM numbered
GROUP BY account, caller_host, object_path, earlier_hits
HAVING misses >= 5
