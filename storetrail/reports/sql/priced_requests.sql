-- Each request once, with its two charges in units of 1 / (2^30 * 10^10), so that sums are exact.
-- uses: requests
SELECT r.*, coalesce(price_class, 'unpriced') AS price_class,
       coalesce((price_per_10k::DECIMAL(38, 6) * 1000000)::HUGEINT * 1073741824, 0) AS request_units,
       coalesce((price_per_gib::DECIMAL(38, 6) * 1000000)::HUGEINT * response_body_size * 10000, 0) AS transfer_units
FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM requests) r
ASOF LEFT JOIN operation_prices p
    ON r.operation_name = p.operation_name AND epoch_us(r.request_time) >= epoch_us(p.valid_from)
