-- uses: invitations
SELECT catalog_name, container_name, count(*) AS invitations, count(DISTINCT sender) AS senders,
       count(DISTINCT sender) > 1 AS collides, arg_min(sender, invitation_position) AS first_sender
FROM invitations
WHERE sender IS NOT NULL
GROUP BY ALL
