-- uses: requests
WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY caller_host, request_time::DATE) AS basket, account || dataset AS name
    FROM requests
    WHERE ok AND operation_name IN ('ReadFile', 'GetBlob')
      AND caller_host IS NOT NULL AND dataset IS NOT NULL AND request_time IS NOT NULL
), pairs AS (
    SELECT basket, a.name AS dataset_a, b.name AS dataset_b
    FROM items a JOIN items b USING (basket) WHERE a.name < b.name
), subsets AS (
    SELECT *, NULL::VARCHAR AS dataset_c FROM pairs
    UNION ALL
    SELECT * FROM pairs JOIN items USING (basket) WHERE dataset_b < name
)
SELECT dataset_a, dataset_b, dataset_c, count(*) AS baskets, count(*) / (SELECT max(basket) FROM items) AS basket_share
FROM subsets
GROUP BY dataset_a, dataset_b, dataset_c
HAVING count(*) >= 2
