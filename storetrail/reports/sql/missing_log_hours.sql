-- uses: layout_lines
WITH expected AS (
    SELECT *, unnest(range(TIMESTAMP '2024-12-31', TIMESTAMP '2025-01-02', INTERVAL 1 HOUR)) AS folder_hour
    FROM (SELECT DISTINCT share_name, account, category FROM layout_lines)
), missing AS (
    SELECT *, folder_hour - to_hours(
               row_number() OVER (PARTITION BY share_name, account, category ORDER BY folder_hour)) AS run
    FROM expected ANTI JOIN layout_lines USING (share_name, account, category, folder_hour)
)
SELECT share_name, account, category, min(folder_hour) AS gap_start,
       max(folder_hour) + INTERVAL 1 HOUR AS gap_end, count(*)::INT AS missing_hours
FROM missing
GROUP BY share_name, account, category, run
