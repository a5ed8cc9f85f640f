-- The counts that approx_heavy_product_networks estimates.
SELECT product_id, mcc, count(*) AS records
FROM usage_records
WHERE product_id IS NOT NULL AND mcc IS NOT NULL
GROUP BY ALL
