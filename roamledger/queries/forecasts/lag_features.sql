WITH dated AS (
    SELECT DISTINCT *, try(make_date(stat_year, stat_month, stat_day)) AS ds FROM country_days
),
labelled AS (
    SELECT *, 'usage' AS label, usage_gb AS value FROM dated
    UNION ALL
    SELECT *, 'peak', peak FROM dated
)
SELECT country_code, label, ds, value, prev_value, active_devices, new_orders, price_index, is_holiday, signal_score
FROM (
    SELECT *, lag(value) OVER (PARTITION BY country_code, label ORDER BY ds) AS prev_value
    FROM labelled
    WHERE ds IS NOT NULL
)
WHERE COLUMNS(*) IS NOT NULL
