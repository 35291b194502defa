-- uses: requests
WITH edges AS (
    SELECT account, object_path, etag, range_bytes,
           unnest([range_start, range_end + 1]) AS place, unnest([1, -1]) AS change
    FROM requests
    WHERE category = 'read' AND ok AND range_bytes IS NOT NULL AND object_path IS NOT NULL
), stretches AS (
    SELECT *, sum(change) OVER w AS cover, lead(place) OVER w - place AS width
    FROM edges
    WINDOW w AS (PARTITION BY account, object_path, etag ORDER BY place)
)
SELECT account, object_path, etag, count(*) FILTER (change = 1) AS reads,
       (sum(range_bytes) FILTER (change = 1))::BIGINT AS requested_bytes,
       (sum(width) FILTER (cover > 0))::BIGINT AS distinct_bytes,
       requested_bytes / distinct_bytes AS amplification
FROM stretches
GROUP BY account, object_path, etag
