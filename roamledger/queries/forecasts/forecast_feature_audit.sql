WITH dated AS (
    SELECT *,
        lag(usage_gb) OVER (PARTITION BY country_code ORDER BY ds) IS NOT NULL AS has_previous,
        [active_devices, new_orders, price_index, is_holiday, signal_score] AS readings,
        7 - list_count(readings || [usage_gb, peak]) AS gaps
    FROM (SELECT DISTINCT *, try(make_date(stat_year, stat_month, stat_day)) AS ds FROM country_days)
    WHERE ds IS NOT NULL
),
audit AS (
    SELECT
        country_code, feature,
        count(*) AS days,
        count(*) FILTER (reading IS NULL) AS null_days,
        count(*) FILTER (reading IS NULL AND gaps = 1) AS lost_days,
        nullif(corr(reading, usage_gb), 'nan') AS usage_corr,
        nullif(corr(reading, peak), 'nan') AS peak_corr,
        count(*) FILTER (has_previous AND gaps = 0) < 90
            AND count(*) FILTER (has_previous AND gaps = if(reading IS NULL, 1, 0)) >= 90 AS blocks_forecast
    FROM (
        SELECT *,
            unnest(['active_devices', 'new_orders', 'price_index', 'is_holiday', 'signal_score']) AS feature,
            unnest(readings) AS reading
        FROM dated
    )
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(usage_corr) < 1e-9, 0, usage_corr) AS usage_corr, if(abs(peak_corr) < 1e-9, 0, peak_corr) AS peak_corr
)
FROM audit
