-- uses: requests
WITH priced AS (
    SELECT s.*,
           price_per_gib_month - (SELECT price_per_gib_month FROM tier_prices WHERE access_tier = 'Cool') AS premium,
           EXISTS (SELECT 1 FROM requests r WHERE ok AND r.account = s.account AND r.object_path = s.object_path)
               AS touched
    FROM stored_objects s LEFT JOIN tier_prices USING (access_tier)
), judged AS (
    SELECT *, NOT touched AND premium > 0 AND last_modified < TIMESTAMPTZ '2024-11-30 00:00:00+00' AS cold FROM priced
)
SELECT account, nullif(regexp_extract(object_path, '^(/[^/]+/[^/]+)/', 1), '') AS dataset,
       count(*) AS objects, count(*) FILTER (cold) AS cold_objects,
       coalesce(sum(size_bytes) FILTER (cold), 0)::BIGINT AS cold_bytes,
       coalesce(sum(size_bytes / 1073741824 * premium::DOUBLE) FILTER (cold), 0) AS monthly_saving
FROM judged
GROUP BY ALL
