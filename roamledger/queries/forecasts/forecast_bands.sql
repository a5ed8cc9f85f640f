-- uses: posterior_ensemble, ensemble_choice
SELECT
    country_code, label, ds, actual,
    if(blend = 'all', blend_all, blend_forests) AS forecast,
    round((forecast - actual) / nullif(actual, 0), 6) AS mpe,
    actual * 1.2 AS up_20, actual * 1.1 AS up_10, actual * 0.9 AS down_10,
    CASE
        WHEN abs(mpe) <= 0.1 THEN 'inner'
        WHEN mpe > 0.1 AND mpe <= 0.2 THEN 'outer'
        WHEN mpe IS NOT NULL THEN 'outside'
    END AS band
FROM posterior_ensemble JOIN ensemble_choice USING (country_code, label)
