-- uses: billable_records
SELECT product_id, country_code, sum(gb) AS usage_gb
FROM billable_records
WHERE usage_year = 2025 AND usage_month = 3 AND is_local = 0
GROUP BY ALL
