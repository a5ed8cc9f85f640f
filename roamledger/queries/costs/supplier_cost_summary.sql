-- uses: daily_close
SELECT *,
    cost_usd / nullif(usage_gb, 0) AS usd_per_used_gb,
    cost_usd / nullif(sum(cost_usd) OVER (), 0) AS cost_share
FROM (
    SELECT
        supplier_id,
        count(DISTINCT product_id) AS products,
        sum(usage_gb) AS usage_gb,
        sum(traffic_gb) AS traffic_gb,
        sum(coalesce(regular_usd + pooling_usd, regular_usd, pooling_usd)) AS cost_usd
    FROM daily_close JOIN sim_products USING (product_id)
    GROUP BY ALL
)
