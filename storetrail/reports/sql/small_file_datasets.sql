-- uses: requests
WITH objects AS (
    SELECT *, size_bytes < 4194304 AS small,
           (SELECT count(*) FROM requests r
            WHERE r.account = s.account AND r.object_path = s.object_path
              AND ok AND operation_name IN ('ReadFile', 'GetBlob')) AS downloads
    FROM stored_objects s
)
SELECT account, nullif(regexp_extract(object_path, '^(/[^/]+/[^/]+)/', 1), '') AS dataset,
       count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes,
       list_sort(list(size_bytes))[(count(*) + 1) // 2] AS median_bytes,
       count(*) FILTER (small) AS small_objects, sum(downloads)::BIGINT AS reads,
       coalesce(sum(downloads) FILTER (small), 0)::BIGINT AS small_reads
FROM objects
GROUP BY ALL
