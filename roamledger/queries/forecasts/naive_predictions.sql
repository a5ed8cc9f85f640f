-- Models 1, 2 and 3 predict each held-out row by the value 35, 42 and 49 rows earlier.
-- uses: aged_series
SELECT
    country_code, label, model, (31 - today.age)::INTEGER AS step, today.ds,
    today.value AS actual, earlier.value AS prediction
FROM aged_series AS today
JOIN aged_series AS earlier USING (country_code, label)
JOIN (VALUES (1, 35), (2, 42), (3, 49)) AS lags (model, back) ON earlier.age = today.age + back
WHERE today.length >= 90 AND today.age <= 30
