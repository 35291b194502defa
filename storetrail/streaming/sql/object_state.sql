-- uses: requests
WITH changes AS (
    SELECT account, object_path, operation_name NOT IN ('DeleteFile', 'DeleteBlob') AS is_present,
           request_time AS changed_at, CASE WHEN is_present THEN etag END AS etag
    FROM requests
    WHERE ok AND request_time IS NOT NULL AND object_path IS NOT NULL
      AND operation_name IN ('CreatePathFile', 'FlushFile', 'PutBlob', 'DeleteFile', 'DeleteBlob')
    UNION ALL
    SELECT account, object_path, true, make_timestamp(epoch_us(last_modified)), NULL FROM stored_objects
)
SELECT * FROM changes
QUALIFY row_number() OVER (
    PARTITION BY account, object_path ORDER BY changed_at DESC, is_present, etag DESC NULLS LAST) = 1
