-- uses: snapshot_versions
SELECT
    run_date - 1 AS snapshot_date,
    country_code,
    count(*) AS snapshot_rows,
    count(DISTINCT product_id) AS products,
    sum(usage_gb) AS usage_gb,
    sum(traffic_gb) AS traffic_gb
FROM snapshot_versions
WHERE NOT sees_all
GROUP BY ALL
