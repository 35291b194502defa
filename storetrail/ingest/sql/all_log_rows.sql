-- uses: parsed_lines
SELECT line.share_name, * EXCLUDE (line) FROM parsed_lines
