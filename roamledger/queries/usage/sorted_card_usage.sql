-- The values whose quantiles approx_card_usage_quantiles estimates.
-- uses: country_records
SELECT country_code, usage_year, usage_month, list(card_gb ORDER BY card_gb) AS card_gb
FROM (
    SELECT country_code, usage_year, usage_month, imsi, sum(gb) AS card_gb
    FROM country_records
    WHERE imsi IS NOT NULL AND gb IS NOT NULL
    GROUP BY ALL
)
GROUP BY country_code, usage_year, usage_month
