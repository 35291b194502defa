-- uses: requests
WITH reads AS (
    SELECT DISTINCT account, object_path, caller_host, request_time, range_start, range_end
    FROM requests WHERE category = 'read' AND ok AND range_bytes IS NOT NULL
), marked AS (
    SELECT *, range_start IS DISTINCT FROM lag(range_end) OVER w + 1 AS opens, row_number() OVER w AS place
    FROM reads
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY account, object_path, caller_host ORDER BY request_time, range_start, range_end)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account, object_path, caller_host ORDER BY place) AS run_no
    FROM marked
)
SELECT account, object_path, caller_host, run_no, min(request_time) AS started_at, max(request_time) AS ended_at,
       arg_min(range_start, place) AS first_byte, arg_max(range_end, place) AS last_byte, count(*) AS reads
FROM numbered
GROUP BY ALL
