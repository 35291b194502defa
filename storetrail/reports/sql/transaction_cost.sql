-- uses: priced_requests
SELECT account, request_time::DATE AS request_date, price_class, count(*) AS requests,
       sum(request_units) / 1073741824e10 AS request_cost,
       sum(transfer_units) / 1073741824e10 AS transfer_cost,
       sum(request_units + transfer_units) / 1073741824e10 AS total_cost
FROM priced_requests
GROUP BY ALL
