-- uses: account_entries
SELECT subscription_id, entry_position, tenant_id, account, resource_id, resource_group, location,
       account IS NOT NULL AND row_number() OVER (
           PARTITION BY tenant_id, account ORDER BY list_position, entry_position, subscription_id) = 1 AS is_first
FROM account_entries
