-- uses: received_shares, layout_lines
WITH accepted AS (
    SELECT container_name, count(*) AS acceptances FROM received_shares WHERE container_name IS NOT NULL GROUP BY ALL
), arrived AS (
    SELECT share_name AS container_name, count(DISTINCT category) AS categories, count(DISTINCT file_path) AS files,
           make_timestamp(epoch_us(max(appended_at))) AS last_appended_at
    FROM layout_lines GROUP BY ALL
)
SELECT container_name,
       CASE WHEN files IS NULL THEN 'waiting'
            WHEN acceptances IS NULL THEN 'unexpected'
            WHEN categories < 3 THEN 'partial'
            ELSE 'complete' END AS state,
       coalesce(acceptances, 0) AS acceptances, coalesce(files, 0) AS files, last_appended_at
FROM accepted FULL JOIN arrived USING (container_name)
