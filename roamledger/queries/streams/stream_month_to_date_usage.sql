-- uses: billable_records
SELECT usage_year, usage_month, product_id, country_code, is_local, count(*) AS records, sum(gb) AS usage_gb
FROM billable_records
GROUP BY ALL
