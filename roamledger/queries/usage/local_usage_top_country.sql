-- uses: billable_records
SELECT
    product_id,
    first(country_code ORDER BY country_gb DESC NULLS LAST, country_code DESC NULLS LAST) AS top_country,
    sum(country_gb) AS usage_gb
FROM (
    SELECT product_id, country_code, sum(gb) AS country_gb
    FROM billable_records
    WHERE usage_year = 2025 AND usage_month = 3 AND is_local = 1
    GROUP BY ALL
)
GROUP BY product_id
