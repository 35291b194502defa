-- uses: share_log_rows
SELECT * FROM share_log_rows WHERE operationName = 'AppendFile'
