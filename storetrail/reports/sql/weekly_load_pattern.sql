-- uses: requests
WITH timed AS (
    SELECT account, category, (isodow(request_time) - 1) * 24 + hour(request_time) AS slot
    FROM requests WHERE request_time IS NOT NULL
), slots AS (
    SELECT *, unnest(range(168)) AS slot FROM (SELECT account, count(*) AS total FROM timed GROUP BY ALL)
)
SELECT account, (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS hour_of_day,
       count(*) FILTER (category = 'read') AS reads,
       count(*) FILTER (category = 'write') AS writes,
       count(*) FILTER (category = 'delete') AS deletes,
       count(category) / max(total) AS load_share
FROM slots LEFT JOIN timed USING (account, slot)
GROUP BY ALL
