-- uses: share_log_rows
SELECT * FROM share_log_rows
ORDER BY "timestamp" NULLS FIRST, correlationId NULLS FIRST, durationMs NULLS FIRST
LIMIT 1000
