-- uses: naive_predictions
SELECT
    country_code, label, model,
    avg(abs(actual - prediction) / greatest(abs(actual), pow(2, -52))) AS mape,
    avg(abs(actual - prediction_before) / greatest(abs(actual), pow(2, -52))) AS shifted_mape
FROM (
    SELECT *, lag(prediction) OVER (PARTITION BY country_code, label, model ORDER BY step) AS prediction_before
    FROM naive_predictions
)
GROUP BY ALL
