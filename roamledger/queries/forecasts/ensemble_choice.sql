-- uses: posterior_ensemble
SELECT *,
    round(abs(actual_total - forests_total) / nullif(forests_total, 0), 6) AS forests_error,
    round(abs(actual_total - all_total) / nullif(all_total, 0), 6) AS all_error,
    CASE
        WHEN label = 'peak' OR all_error IS NULL OR forests_error <= all_error THEN 'forests'
        ELSE 'all'
    END AS blend
FROM (
    SELECT country_code, label,
        sum(actual) AS actual_total, sum(blend_forests) AS forests_total, sum(blend_all) AS all_total
    FROM posterior_ensemble
    GROUP BY ALL
)
