SELECT subscription_id, tenant_id, list_position, (place - 1)::INT AS entry_position,
       entry ->> '$.name' AS account,
       entry ->> '$.id' AS resource_id,
       regexp_extract(entry ->> '$.id', '.*/resourceGroups/(.*)/providers.*', 1) AS resource_group,
       entry ->> '$.location' AS location
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, json_extract(try_cast(accounts_json AS JSON), '$.value[*]') AS entries FROM account_listings)
)
