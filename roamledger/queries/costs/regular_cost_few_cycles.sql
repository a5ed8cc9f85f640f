-- uses: billing_cycles, product_terms
SELECT
    product_id, cycle_time, cycle_end_time, cards,
    package_gb * cards * cycle_ratio AS traffic_gb,
    price_usd * cards * cycle_ratio AS cost_usd
FROM billing_cycles JOIN product_terms USING (product_id)
WHERE cycle_count <= 2 AND package_gb * cycle_ratio > 0
