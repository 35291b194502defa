-- uses: layout_lines
SELECT file_path, share_name IS NOT NULL AS in_layout,
       share_name, category, subscription_id, resource_group, account, folder_time,
       count(*) AS line_count,
       sum(strlen(l.line_text) + 1)::BIGINT AS byte_count,
       make_timestamp(epoch_us(max(l.appended_at))) AS last_appended_at
FROM log_lines l LEFT JOIN layout_lines USING (file_path, line_no)
GROUP BY ALL
