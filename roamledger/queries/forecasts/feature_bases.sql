-- The columns of future_feature_rows that aren't random.
-- uses: aged_series
WITH observed AS (
    UNPIVOT aged_series
    ON prev_value, active_devices, new_orders, price_index, is_holiday, signal_score
    INTO NAME feature VALUE reading
)
SELECT
    country_code, label, step::INTEGER AS step, feature,
    max(ds) + if(step <= 30, step, step - 30)::INTEGER AS ds,
    avg(reading) AS basis_mean,
    if(stddev_pop(reading) < 1e-9, 0, stddev_pop(reading)) AS basis_std
FROM observed JOIN range(1, 91) AS steps (step) ON age BETWEEN if(step <= 30, 31, 1) AND 60
WHERE length >= 90
GROUP BY country_code, label, step, feature
