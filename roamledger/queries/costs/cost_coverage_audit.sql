-- uses: daily_utilization_snapshot, regular_cost, country_cost_split, pooling_fee
WITH figures AS (
    SELECT
        product_id,
        coalesce(used, 0) AS usage_gb,
        coalesce(packaged, 0) AS package_usd,
        coalesce(split, 0) AS split_usd,
        coalesce(pooled, 0) AS pooling_usd
    FROM (SELECT product_id, sum(usage_gb) AS used FROM daily_utilization_snapshot GROUP BY ALL)
    FULL JOIN (SELECT product_id, sum(cost_usd) AS packaged FROM regular_cost GROUP BY ALL) USING (product_id)
    FULL JOIN (SELECT product_id, sum(cost_usd) AS split FROM country_cost_split GROUP BY ALL) USING (product_id)
    FULL JOIN (SELECT product_id, sum(cost_usd) AS pooled FROM pooling_fee GROUP BY ALL) USING (product_id)
)
SELECT
    product_id,
    CASE
        WHEN package_usd > 0 AND split_usd = 0 THEN 'lost_in_split'
        WHEN package_usd > 0 AND pooling_usd > 0 THEN 'charged_twice'
        WHEN usage_gb > 0 AND package_usd <= 0 AND pooling_usd <= 0 THEN 'not_charged'
        WHEN package_usd > 0 AND usage_gb <= 0 THEN 'unused'
    END AS finding,
    usage_gb, package_usd, split_usd, pooling_usd
FROM figures
WHERE finding IS NOT NULL
