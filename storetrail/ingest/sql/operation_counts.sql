-- uses: share_log_rows
SELECT operationName, count(*) AS cnt FROM share_log_rows GROUP BY operationName
