-- uses: requests
WITH used AS (
    SELECT * FROM requests WHERE ok AND request_time IS NOT NULL AND object_path IS NOT NULL
), writes AS (
    SELECT account, object_path, request_time AS written_at FROM used WHERE operation_name IN ('FlushFile', 'PutBlob')
    UNION
    SELECT account, object_path, make_timestamp(epoch_us(last_modified)) FROM stored_objects
)
SELECT r.account,
       CASE WHEN written_at IS NULL THEN 'unknown'
            WHEN request_time < written_at + INTERVAL 1 HOUR THEN 'under_1h'
            WHEN request_time < written_at + INTERVAL 1 DAY THEN 'under_1d'
            WHEN request_time < written_at + INTERVAL 7 DAY THEN 'under_7d'
            WHEN request_time < written_at + INTERVAL 30 DAY THEN 'under_30d'
            ELSE 'older' END AS age_band,
       count(*) AS reads, coalesce(sum(response_body_size), 0)::BIGINT AS read_bytes
FROM (SELECT * FROM used WHERE operation_name IN ('ReadFile', 'GetBlob')) r
ASOF LEFT JOIN writes w ON r.account = w.account AND r.object_path = w.object_path AND request_time >= written_at
GROUP BY ALL
