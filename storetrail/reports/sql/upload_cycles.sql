-- uses: requests
WITH used AS (
    SELECT * FROM requests WHERE ok AND request_time IS NOT NULL AND object_path IS NOT NULL
), uploads AS (
    SELECT DISTINCT account, object_path, request_time AS created_at FROM used WHERE operation_name = 'CreatePathFile'
)
SELECT u.account, u.object_path, created_at,
       count(*) FILTER (operation_name = 'AppendFile') AS appends,
       count(*) FILTER (operation_name = 'FlushFile') AS flushes,
       coalesce(sum(request_body_size) FILTER (operation_name = 'AppendFile'), 0)::BIGINT AS appended_bytes,
       max(request_time) FILTER (operation_name = 'FlushFile') AS last_flush_at,
       appends > 0 AND (flushes = 0 OR max(request_time) FILTER (operation_name = 'AppendFile') > last_flush_at)
           AS unflushed
FROM used r
ASOF JOIN uploads u ON r.account = u.account AND r.object_path = u.object_path AND r.request_time >= u.created_at
GROUP BY u.account, u.object_path, created_at
