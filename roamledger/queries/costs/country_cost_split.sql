-- uses: regular_cost, daily_utilization_snapshot, product_footprint
SELECT product_id, country_code, total_usd * traffic_gb / nullif(product_traffic_gb, 0) AS cost_usd
FROM (SELECT product_id, sum(cost_usd) AS total_usd FROM regular_cost GROUP BY ALL)
JOIN product_footprint USING (product_id)
JOIN daily_utilization_snapshot USING (product_id)
WHERE countries > 1
UNION ALL
SELECT product_id, some_country, cost_usd
FROM regular_cost LEFT JOIN product_footprint USING (product_id)
WHERE coalesce(countries, 0) <= 1
