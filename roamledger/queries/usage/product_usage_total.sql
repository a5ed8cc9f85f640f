-- uses: billable_records
SELECT product_id, sum(gb) AS usage_gb
FROM billable_records
WHERE usage_year = 2025 AND usage_month = 3
GROUP BY ALL
