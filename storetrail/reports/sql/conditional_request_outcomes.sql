-- uses: requests
WITH conditions AS (
    SELECT *, unnest(list_distinct([
               translate(trim(split_part(piece, '=', 1), ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               FOR piece IN string_split(conditions_used, ';')])) AS condition_name
    FROM requests WHERE category IN ('read', 'write')
)
SELECT account, operation_name, condition_name, count(*) AS requests, count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (status_code = 304) AS not_modified, count(*) FILTER (status_code IN (409, 412)) AS rejected
FROM conditions
WHERE condition_name <> ''
GROUP BY ALL
