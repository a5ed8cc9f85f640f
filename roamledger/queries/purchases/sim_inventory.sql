SELECT
    stock_id, country_code, product_id, product_name, supplier, is_local, pooling, imsi_num,
    package_size, unit_cost_usd,
    package_size * unit_cost_usd AS price_usd,
    CASE
        WHEN pooling = 1 OR is_local = 0 THEN 'backup'
        WHEN pooling = 0 AND is_local = 1 THEN 'spare'
        ELSE 'unknown'
    END AS pack_role
FROM sim_stock
WHERE NOT contains(lower(product_name), 'test')
