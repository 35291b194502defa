-- uses: data_flows
WITH RECURSIVE nodes AS (
    SELECT dataset, sum(fed)::BIGINT AS fed_by
    FROM (SELECT unnest([source, target]) AS dataset, unnest([0, 1]) AS fed FROM data_flows)
    GROUP BY ALL
), walks AS (
    SELECT dataset, 0 AS steps, dataset AS origin FROM nodes WHERE fed_by = 0
    UNION
    SELECT target, steps + 1, origin FROM walks JOIN data_flows ON dataset = source
    WHERE steps < (SELECT count(*) FROM nodes)
)
SELECT dataset, fed_by, min(steps)::INT AS depth, first(origin ORDER BY steps, origin) AS nearest_source
FROM nodes LEFT JOIN walks USING (dataset)
GROUP BY ALL
