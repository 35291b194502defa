-- uses: requests
WITH RECURSIVE links AS (
    SELECT DISTINCT caller_host, account || dataset AS name
    FROM requests WHERE ok AND caller_host IS NOT NULL AND dataset IS NOT NULL
), edges AS (
    SELECT 'caller' AS from_kind, caller_host AS from_name, 'dataset' AS to_kind, name AS to_name FROM links
    UNION ALL
    SELECT 'dataset', name, 'caller', caller_host FROM links
), reached AS (
    SELECT DISTINCT name AS origin, 'dataset' AS node_kind, name AS node_name FROM links
    UNION
    SELECT origin, to_kind, to_name FROM reached JOIN edges ON node_kind = from_kind AND node_name = from_name
)
SELECT *, count(*) FILTER (node_kind = 'caller') OVER (PARTITION BY group_id) AS group_callers,
       count(*) FILTER (node_kind = 'dataset') OVER (PARTITION BY group_id) AS group_datasets
FROM (SELECT node_kind, node_name, min(origin) AS group_id FROM reached GROUP BY ALL)
