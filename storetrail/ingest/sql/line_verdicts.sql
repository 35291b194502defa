-- uses: parsed_lines
SELECT line.file_path,
       CASE WHEN line.document IS NULL THEN 'not_json'
            WHEN "timestamp" IS NULL THEN 'bad_time'
            WHEN (durationMs IS NULL AND json_type(line.document, '$.durationMs') <> 'NULL')
              OR (statusCode IS NULL AND json_type(line.document, '$.statusCode') <> 'NULL')
              OR (serverLatencyMs IS NULL AND json_type(line.document, '$.properties.serverLatencyMs') <> 'NULL')
              OR (responseBodySize IS NULL AND json_type(line.document, '$.properties.responseBodySize') <> 'NULL'
                  AND line.category = 'read') THEN 'bad_number'
            ELSE 'accepted' END AS verdict,
       count(*) AS line_count
FROM parsed_lines
GROUP BY ALL
