-- uses: requests
WITH agents AS (
    SELECT *,
           nullif(translate(regexp_extract(user_agent_header, '^ *([^ /]*)', 1),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS product,
           nullif(regexp_extract(user_agent_header, '^ *[^ /]*/([^ ]*)', 1), '') AS product_version
    FROM requests
)
SELECT account, product, product_version, count(*) AS requests,
       count(*) FILTER (status_code >= 400) AS failed, count(DISTINCT caller_host) AS callers,
       count(*) / sum(count(*)) OVER (PARTITION BY account) AS request_share
FROM agents
GROUP BY account, product, product_version
