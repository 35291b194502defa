-- The archived lines of the files that fit the layout, with what their path tells.
SELECT * EXCLUDE (part),
       part[1] AS share_name, part[3] AS category, part[5] AS subscription_id,
       part[7] AS resource_group, part[11] AS account,
       try_strptime(array_to_string(part[14:17], '/'), 'y=%Y/m=%m/d=%d/h=%H') AS folder_hour,
       try_strptime(array_to_string(part[14:18], '/'), 'y=%Y/m=%m/d=%d/h=%H/m=%M') AS folder_time,
       CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS document
FROM (SELECT *, string_split(file_path, '/') AS part FROM log_lines)
WHERE regexp_full_match(file_path,
    '[^/]+/logs/(read|write|delete)/subscriptions/[^/]+/resourceGroups/[^/]+/providers/Cloud\.Storage'
    || '/storageAccounts/[^/]+/blobServices/default/y=\d{4}/m=\d\d/d=\d\d/h=\d\d/m=\d\d/[^/]+')
