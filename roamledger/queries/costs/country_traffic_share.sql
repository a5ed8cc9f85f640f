-- uses: daily_utilization_snapshot, product_footprint
SELECT
    product_id, country_code, countries, traffic_gb, product_traffic_gb,
    traffic_gb / nullif(product_traffic_gb, 0) AS traffic_share
FROM (SELECT product_id, country_code, sum(traffic_gb) AS traffic_gb FROM daily_utilization_snapshot GROUP BY ALL)
JOIN product_footprint USING (product_id)
WHERE countries > 1
