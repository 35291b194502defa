-- uses: layout_lines
WITH objects AS (
    SELECT category, folder_hour, document, count(*) OVER (PARTITION BY category) AS lines
    FROM layout_lines WHERE document IS NOT NULL
), top AS (
    SELECT category, folder_hour, lines, m.key AS field_name, m.type AS kind, m.value AS content
    FROM objects, LATERAL json_each(document) m
), fields AS (
    SELECT * EXCLUDE (content) FROM top
    UNION ALL
    SELECT category, folder_hour, lines, field_name || '.' || m.key, m.type
    FROM (SELECT * FROM top WHERE kind = 'OBJECT'), LATERAL json_each(content) m
)
SELECT category, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS line_count, count(*) / max(lines) AS line_share, min(folder_hour) AS first_folder_hour
FROM fields
GROUP BY ALL
