-- uses: share_log_rows
SELECT * FROM share_log_rows
WHERE "timestamp" >= TIMESTAMP '2024-12-31 13:30:00' AND "timestamp" < TIMESTAMP '2025-01-01 10:15:00'
