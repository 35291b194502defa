-- uses: requests
WITH objects AS (
    SELECT s.*, count(r.uri) AS downloads, coalesce(sum(response_body_size), 0) AS bytes
    FROM stored_objects s
    LEFT JOIN requests r
        ON s.account = r.account AND s.object_path = r.object_path AND ok AND operation_name IN ('ReadFile', 'GetBlob')
    GROUP BY ALL
), ruled AS (
    SELECT *, unnest([7, 30, 90, 180, 365]) AS after_days,
           price_per_gib_month - (SELECT price_per_gib_month FROM tier_prices WHERE access_tier = 'Cool') AS premium
    FROM objects JOIN tier_prices USING (access_tier)
)
SELECT account, after_days, count(*) AS moved_objects, sum(size_bytes)::BIGINT AS moved_bytes,
       sum(size_bytes / 1073741824 * premium::DOUBLE) AS monthly_saving,
       sum(downloads)::BIGINT AS affected_reads, sum(bytes)::BIGINT AS affected_read_bytes
FROM ruled
WHERE premium > 0 AND epoch_us(last_modified) <= epoch_us(TIMESTAMP '2024-12-16' - to_days(after_days))
GROUP BY ALL
