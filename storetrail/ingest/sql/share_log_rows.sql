-- uses: parsed_lines
SELECT * EXCLUDE (line) FROM parsed_lines WHERE line.share_name = 'quillmere-retail'
