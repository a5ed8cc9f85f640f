-- uses: naive_predictions
WITH judged AS (
    SELECT *,
        stddev_pop(prediction) OVER own AS deviation,
        (prediction - avg(prediction) OVER own) / nullif(deviation, 0) AS distance,
        exp(-distance * distance / 2) / deviation AS density
    FROM naive_predictions
    WINDOW own AS (PARTITION BY country_code, label, model)
),
blended AS (
    SELECT
        country_code, label, step, ds, actual, blend,
        if(
            min(deviation) < 1e-9 OR sum(prior * density) = 0,
            sum(prior * prediction) / sum(prior),
            sum(prior * density * prediction) / sum(prior * density)
        ) AS forecast
    FROM judged
    JOIN (
        VALUES ('forests', 1, 0.5), ('forests', 2, 0.5), ('all', 1, 0.1), ('all', 2, 0.1), ('all', 3, 0.8)
    ) AS priors (blend, model, prior) USING (model)
    GROUP BY ALL
)
SELECT
    country_code, label, step, ds, actual,
    max(forecast) FILTER (blend = 'forests') AS blend_forests,
    max(forecast) FILTER (blend = 'all') AS blend_all
FROM blended
GROUP BY ALL
