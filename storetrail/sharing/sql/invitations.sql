SELECT catalog_name, (place - 1)::INT AS invitation_position,
       entry ->> '$.name' AS invitation_id,
       entry ->> '$.properties.location' AS share_location,
       entry ->> '$.properties.senderTenantName' AS sender,
       translate(sender, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz-') AS container_name
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, json_extract(try_cast(invitations_json AS JSON), '$.value[*]') AS entries FROM catalog_listings)
)
