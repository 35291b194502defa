-- uses: parsed_lines
SELECT * EXCLUDE (line)
FROM parsed_lines
WHERE line.share_name = 'quillmere-retail' AND correlationId IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY correlationId ORDER BY line.appended_at DESC, line.file_path DESC, line.line_no DESC) = 1
