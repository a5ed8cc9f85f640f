-- uses: purchase_plan_totals, backup_unit_cost, sim_inventory
WITH spare AS (
    SELECT DISTINCT ON (country_code, product_id) country_code, product_id AS spare_product_id, price_usd
    FROM sim_inventory
    WHERE pack_role = 'spare'
    ORDER BY stock_id
)
SELECT
    plan_id, country_code, total_cost_usd, nominal_gb, capped_gb,
    assumed_usage_gb * inflate_factor * unit_cost_usd AS backup_cost_usd,
    inflate_factor * assumed_peak * price_usd AS spare_cost_usd,
    CASE
        WHEN assumed_usage_gb IS NULL OR inflate_factor IS NULL THEN 'incomplete'
        WHEN nominal_gb > assumed_usage_gb * (1 + inflate_factor) THEN 'enough'
        WHEN packs IS NULL THEN 'no_backup'
        WHEN spare_cost_usd IS NULL THEN 'incomplete'
        WHEN backup_cost_usd < spare_cost_usd THEN 'spare_too_dear'
        ELSE 'review_trend'
    END AS advice,
    round_even(assumed_usage_gb / nullif(capped_gb, 0) * 1000, 0) / 10 AS utilization_pct
FROM purchase_plans
JOIN purchase_plan_totals USING (plan_id, country_code)
LEFT JOIN backup_unit_cost USING (country_code)
LEFT JOIN spare USING (country_code, spare_product_id)
