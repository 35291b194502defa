-- The access records with their properties lifted and the derived fields added. Times are plain UTC.
SELECT *,
       nullif(regexp_extract(object_path, '^(/[^/]+/[^/]+)/', 1), '') AS dataset,
       CASE WHEN range_start <= range_end AND range_end < 1000000000000000
            THEN range_end - range_start + 1 END AS range_bytes
FROM (
    SELECT * EXCLUDE (properties, arrived_at, request_time),
           properties.*,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           make_timestamp(epoch_us(request_time)) AS request_time,
           regexp_replace(caller_ip_address, ':\d+$', '') AS caller_host,
           nullif(regexp_extract(uri, '^[^/]*//[^/?]*(/[^?]*)', 1), '') AS object_path,
           try_cast(regexp_extract(properties.download_range, 'bytes=(\d+)-(\d+)', 1) AS BIGINT) AS range_start,
           try_cast(regexp_extract(properties.download_range, 'bytes=(\d+)-(\d+)', 2) AS BIGINT) AS range_end,
           status_code BETWEEN 200 AND 299 AS ok,
           CASE WHEN category = 'read' THEN coalesce(properties.response_body_size, 0) ELSE 0 END AS bytes_read
    FROM access_records
)
