-- uses: parsed_lines
SELECT * EXCLUDE (line)
FROM parsed_lines
WHERE line.share_name = 'quillmere-retail' AND line.category IN ('read', 'write')
  AND line.folder_hour >= TIMESTAMP '2024-12-31 12:00:00' AND line.folder_hour < TIMESTAMP '2025-01-01 12:00:00'
