-- uses: requests
WITH used AS (
    SELECT * FROM requests WHERE ok AND request_time IS NOT NULL AND object_path IS NOT NULL
), written AS (
    SELECT account, dataset, object_path,
           max(request_time) FILTER (operation_name IN ('FlushFile', 'PutBlob')) AS written_at,
           sum(request_body_size) FILTER (operation_name IN ('AppendFile', 'PutBlob')) AS bytes
    FROM used GROUP BY ALL
), judged AS (
    SELECT *, NOT EXISTS (
               SELECT 1 FROM used u
               WHERE u.account = w.account AND u.object_path = w.object_path AND request_time >= written_at
                 AND operation_name IN ('ReadFile', 'GetBlob', 'DeleteFile', 'DeleteBlob')) AS unread
    FROM written w
    WHERE written_at IS NOT NULL
)
SELECT account, dataset, count(*) AS written_objects, count(*) FILTER (unread) AS unread_objects,
       coalesce(sum(bytes) FILTER (unread), 0)::BIGINT AS unread_bytes
FROM judged
GROUP BY ALL
