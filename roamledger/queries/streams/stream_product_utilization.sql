-- uses: purchased_traffic, product_usage_total, billable_records
SELECT
    product_id, purchased_gb, usage_gb,
    usage_gb / purchased_gb AS utilization,
    min(usage_day) FILTER (so_far - purchased_gb > 1e-6) AS exhausted_day
FROM (
    SELECT product_id, usage_day, sum(gb) OVER (PARTITION BY product_id ORDER BY usage_day) AS so_far
    FROM billable_records
    WHERE usage_year = 2025 AND usage_month = 3
)
JOIN purchased_traffic USING (product_id)
JOIN product_usage_total USING (product_id)
WHERE purchased_gb > 0 AND usage_gb IS NOT NULL
GROUP BY product_id, purchased_gb, usage_gb
