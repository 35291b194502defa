-- uses: requests
WITH downloads AS (
    SELECT * FROM requests WHERE ok AND operation_name IN ('ReadFile', 'GetBlob')
), objects AS (
    SELECT s.*, count(d.uri) AS downloads, coalesce(sum(response_body_size), 0) AS bytes
    FROM stored_objects s LEFT JOIN downloads d ON s.account = d.account AND s.object_path = d.object_path
    GROUP BY ALL
)
SELECT account, nullif(regexp_extract(object_path, '^(/[^/]+/[^/]+)/', 1), '') AS dataset, access_tier,
       count(*) AS objects, sum(size_bytes)::BIGINT AS stored_bytes, count(*) FILTER (downloads > 0) AS read_objects,
       sum(downloads)::BIGINT AS reads, sum(bytes)::BIGINT AS read_bytes,
       sum(bytes) / nullif(sum(size_bytes), 0) AS turnover
FROM objects
GROUP BY ALL
