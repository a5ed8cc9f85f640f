-- uses: aged_series
SELECT
    country_code, label,
    count(*) FILTER (age > 30) AS train_rows,
    count(*) FILTER (age <= 30) AS holdout_rows,
    max(ds) FILTER (age > 30) AS train_end,
    avg(value) FILTER (age > 30) AS train_mean,
    min(ds) FILTER (age <= 30) AS holdout_start,
    max(ds) AS holdout_end,
    sum(value) FILTER (age <= 30) AS holdout_total,
    max(value) FILTER (age <= 30) AS holdout_max,
    count(*) >= 90 AS can_forecast
FROM aged_series
GROUP BY country_code, label
