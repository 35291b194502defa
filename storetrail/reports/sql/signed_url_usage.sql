-- uses: requests
WITH signed AS (
    SELECT *, string_split(regexp_extract(uri, '\?(.*)', 1), '&') AS parameters
    FROM requests
    WHERE len([p FOR p IN parameters IF p LIKE 'sig=%']) > 0
)
SELECT account,
       [p[8:] FOR p IN parameters IF p LIKE 'policy=%'][1] AS policy,
       [p[4:] FOR p IN parameters IF p LIKE 'sp=%'][1] AS permissions,
       sha256([p[5:] FOR p IN parameters IF p LIKE 'sig=%'][1]) AS signature_sha256,
       caller_host, count(*) AS requests,
       count(*) FILTER (lower(protocol) = 'http') AS unencrypted, count(*) FILTER (status_code = 403) AS denied,
       sum(bytes_read)::BIGINT AS read_bytes, max(request_time) AS last_seen
FROM signed
GROUP BY 1, 2, 3, 4, 5
