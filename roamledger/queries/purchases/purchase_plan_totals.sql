-- uses: sim_inventory
WITH pack AS (
    SELECT DISTINCT ON (country_code, product_id) * FROM sim_inventory WHERE is_local = 1 ORDER BY stock_id
),
used AS (
    SELECT plan_id, cards, package_size, unit_cost_usd
    FROM (SELECT plan_id, country_code, unnest(plan_lines, recursive := true) FROM purchase_plans)
    JOIN pack USING (country_code, product_id)
    WHERE cards IS NOT NULL
)
SELECT
    plan_id, country_code,
    count(cards) AS lines_used,
    coalesce(max(len(plan_lines)), 0) - count(cards) AS lines_skipped,
    coalesce(sum(cards * package_size * unit_cost_usd), 0) AS total_cost_usd,
    coalesce(sum(cards * package_size), 0) AS nominal_gb,
    coalesce(sum(cards * if(package_size > 60, 60, package_size)), 0) AS capped_gb
FROM purchase_plans LEFT JOIN used USING (plan_id)
GROUP BY plan_id, country_code
