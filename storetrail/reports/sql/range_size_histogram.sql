-- uses: requests
WITH buckets AS (
    SELECT account,
           list_max([1::BIGINT << bit FOR bit IN range(50) IF 1::BIGINT << bit <= range_bytes]) AS bucket_bytes,
           count(*) AS requests, sum(range_bytes)::BIGINT AS requested_bytes
    FROM requests
    WHERE category = 'read' AND download_range IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, (SELECT sum(o.requests) FILTER (o.bucket_bytes <= b.bucket_bytes) / sum(o.requests)
           FROM buckets o WHERE o.account = b.account AND o.bucket_bytes IS NOT NULL) AS cumulative_share
FROM buckets b
