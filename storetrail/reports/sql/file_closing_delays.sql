-- uses: layout_lines
WITH waits AS (
    SELECT share_name, file_path,
           greatest(date_diff('hour', folder_hour, make_timestamp(epoch_us(appended_at))), 0) AS grace_hours
    FROM layout_lines
    WHERE folder_hour IS NOT NULL
), graded AS (
    SELECT *, max(grace_hours) OVER (PARTITION BY file_path) AS file_grace,
           cume_dist() OVER (PARTITION BY share_name ORDER BY grace_hours) AS seen_share
    FROM waits
)
SELECT share_name, grace_hours, count(DISTINCT file_path) FILTER (file_grace = grace_hours) AS files_completed,
       count(*) AS lines, max(seen_share) AS seen_share
FROM graded
GROUP BY share_name, grace_hours
