-- uses: account_directory, root_collections, invitations
WITH picked AS (
    SELECT r.request_id, i.*
    FROM receive_requests r JOIN invitations i USING (catalog_name)
    WHERE CASE WHEN sender_name <> '' THEN sender = sender_name ELSE invitation_position = 0 END
), checked AS (
    SELECT request_id, subscription_id,
           CASE WHEN '' IN (coalesce(tenant_id, ''), coalesce(catalog_name, ''), coalesce(account, ''))
                    THEN 'missing_argument'
                WHEN subscription_id IS NULL THEN 'account_not_found'
                WHEN request_id NOT IN (SELECT request_id FROM picked) THEN 'invitation_not_found'
                WHEN root_collection IS NULL THEN 'no_root_collection'
                ELSE 'ok' END AS status
    FROM receive_requests
    LEFT JOIN (SELECT * FROM account_directory WHERE is_first) USING (tenant_id, account)
    LEFT JOIN root_collections USING (catalog_name)
), planned AS (
    SELECT request_id, invitation_position, invitation_id, share_location, subscription_id, container_name,
           'share-logs-from-' || container_name AS received_share
    FROM checked JOIN picked USING (request_id)
    WHERE status = 'ok'
)
SELECT * FROM (SELECT request_id, status FROM checked) LEFT JOIN planned USING (request_id)
