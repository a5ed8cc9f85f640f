-- uses: daily_utilization_snapshot, billing_cycles
SELECT product_id, country_code, count(*) AS snapshot_rows, sum(usage_gb) AS usage_gb, sum(traffic_gb) AS traffic_gb
FROM daily_utilization_snapshot
ANTI JOIN (FROM billing_cycles JOIN sim_products USING (product_id) WHERE package_type = 0) USING (product_id)
GROUP BY ALL
