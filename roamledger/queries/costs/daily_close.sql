-- uses: daily_utilization_snapshot, month_to_date_cost
SELECT
    coalesce(used.product_id, paid.product_id) AS product_id,
    coalesce(used.country_code, paid.country_code) AS country_code,
    usage_gb, traffic_gb, regular_usd, pooling_usd,
    usage_gb / nullif(traffic_gb, 0) AS utilization,
    total_usd / nullif(usage_gb, 0) AS usd_per_used_gb
FROM (
    SELECT product_id, country_code, sum(usage_gb) AS usage_gb, sum(traffic_gb) AS traffic_gb
    FROM daily_utilization_snapshot
    GROUP BY ALL
) AS used
FULL JOIN (
    SELECT
        product_id, country_code,
        sum(cost_usd) FILTER (cost_type = 'Regular') AS regular_usd,
        sum(cost_usd) FILTER (cost_type = 'Pooling') AS pooling_usd,
        sum(cost_usd) AS total_usd
    FROM month_to_date_cost
    GROUP BY ALL
) AS paid ON used.product_id = paid.product_id AND used.country_code IS NOT DISTINCT FROM paid.country_code
