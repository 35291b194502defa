-- uses: requests, account_entries
WITH homes AS (
    SELECT * FROM account_entries
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY list_position, subscription_id, entry_position) = 1
)
SELECT location, subscription_id, resource_group,
       count(DISTINCT account) AS accounts, count(*) AS requests, sum(bytes_read)::BIGINT AS read_bytes
FROM requests LEFT JOIN homes USING (account)
GROUP BY ALL
