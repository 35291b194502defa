-- uses: requests
SELECT share_name,
       row_number() OVER (PARTITION BY share_name ORDER BY read_bytes DESC, account, object_path)::INT AS object_rank,
       * EXCLUDE (share_name)
FROM (
    SELECT share_name, account, object_path, count(*) AS reads,
           coalesce(sum(response_body_size), 0)::BIGINT AS read_bytes, count(DISTINCT caller_host) AS callers
    FROM requests
    WHERE operation_name IN ('ReadFile', 'GetBlob') AND ok AND object_path IS NOT NULL
    GROUP BY ALL
)
QUALIFY object_rank <= 20
