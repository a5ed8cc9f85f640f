-- uses: country_cost_split, pooling_fee
SELECT *, DATE '2025-03-20' AS period
FROM (
    SELECT product_id, country_code, cost_usd, 'Regular' AS cost_type FROM country_cost_split
    UNION ALL
    SELECT product_id, country_code, cost_usd, 'Pooling' FROM pooling_fee
)
