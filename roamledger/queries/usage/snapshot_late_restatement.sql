-- uses: snapshot_versions
SELECT
    product_id,
    country_code,
    CASE WHEN min(sees_all) THEN 'added' WHEN NOT max(sees_all) THEN 'removed' ELSE 'kept' END AS change_kind,
    sum(usage_gb) FILTER (NOT sees_all) AS usage_before,
    sum(usage_gb) FILTER (sees_all) AS usage_after,
    sum(traffic_gb) FILTER (NOT sees_all) AS traffic_before,
    sum(traffic_gb) FILTER (sees_all) AS traffic_after
FROM snapshot_versions
SEMI JOIN (
    FROM usage_records WHERE received_at >= DATE '2025-03-21' AND usage_year = 2025 AND usage_month = 3
) USING (product_id)
WHERE run_date = DATE '2025-03-21'
GROUP BY product_id, country_code
