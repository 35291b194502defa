-- uses: account_directory, root_collections
WITH checked AS (
    SELECT *,
           CASE WHEN '' IN (coalesce(tenant_id, ''), coalesce(catalog_name, ''), coalesce(account, ''))
                    THEN 'missing_argument'
                WHEN subscription_id IS NULL THEN 'account_not_found'
                WHEN create_source AND root_collection IS NULL THEN 'no_root_collection'
                ELSE 'ok' END AS status
    FROM send_requests
    LEFT JOIN (SELECT * FROM account_directory WHERE is_first) USING (tenant_id, account)
    LEFT JOIN root_collections USING (catalog_name)
), planned AS (
    SELECT request_id, subscription_id, resource_id, resource_group, location,
           'logs-to-recipient-' || account AS sent_share,
           CASE WHEN create_source THEN 'logs-source-' || account END AS source_name,
           CASE WHEN create_source THEN root_collection END AS root_collection,
           CASE WHEN share_with <> '' THEN 'User' ELSE 'Application' END AS invitation_kind
    FROM checked
    WHERE status = 'ok'
)
SELECT * FROM (SELECT request_id, status FROM checked) LEFT JOIN planned USING (request_id)
