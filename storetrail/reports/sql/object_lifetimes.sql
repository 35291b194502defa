-- uses: requests
WITH events AS (
    SELECT account, object_path, request_time, operation_name IN ('DeleteFile', 'DeleteBlob') AS deletes
    FROM requests
    WHERE ok AND request_time IS NOT NULL AND object_path IS NOT NULL
      AND operation_name IN ('CreatePathFile', 'PutBlob', 'DeleteFile', 'DeleteBlob')
), changes AS (
    SELECT * FROM events
    QUALIFY deletes <> lag(deletes, 1, true) OVER (PARTITION BY account, object_path ORDER BY request_time, deletes)
)
SELECT account, object_path, request_time AS created_at,
       lead(request_time) OVER (PARTITION BY account, object_path ORDER BY request_time, deletes) AS deleted_at,
       (epoch_us(deleted_at) - epoch_us(created_at)) // 1000000 AS lifetime_seconds
FROM changes
QUALIFY NOT deletes
