-- uses: metered_records, product_terms, purchased_traffic
SELECT
    CASE
        WHEN usage_year <> 2025 OR usage_month <> 3 THEN 'other_month'
        WHEN billable IS NULL THEN 'unknown_product'
        WHEN NOT billable THEN 'not_billable'
        WHEN mcc IS NULL OR mcc NOT IN (SELECT mcc FROM network_countries) THEN 'unknown_mcc'
        WHEN is_local IS NULL OR is_local NOT IN (0, 1) THEN 'bad_flag'
        WHEN is_local = 0 AND cycle_class IS NULL THEN 'nothing_purchased'
        WHEN gb IS NULL THEN 'bad_flux'
        ELSE 'counted'
    END AS outcome,
    supplier_id,
    count(*) AS records,
    sum(gb) AS usage_gb
FROM metered_records
LEFT JOIN sim_products USING (product_id)
LEFT JOIN product_terms USING (product_id)
LEFT JOIN purchased_traffic USING (product_id)
GROUP BY ALL
