-- uses: aged_series
WITH blocked AS (
    SELECT *, ((age - 1) // 30 + 1)::INTEGER AS block FROM aged_series
),
predicted AS (
    SELECT
        country_code, label, today.block, today.ds, today.value,
        arg_max(earlier.value, earlier.ds) AS "last",
        avg(earlier.value) AS "mean",
        coalesce(avg(earlier.value) FILTER (isodow(earlier.ds) = isodow(today.ds)), avg(earlier.value)) AS "weekday"
    FROM blocked AS today JOIN blocked AS earlier USING (country_code, label)
    WHERE earlier.block = today.block + 1
    GROUP BY ALL
    HAVING count(*) = 30
)
SELECT
    country_code, label, block, method,
    min(ds) AS block_start,
    sum(value) AS actual_total,
    sum(forecast) AS forecast_total,
    if(avg(abs(value - forecast)) < 1e-9, 0, avg(abs(value - forecast))) AS mae
FROM (UNPIVOT predicted ON "last", "mean", "weekday" INTO NAME method VALUE forecast)
GROUP BY country_code, label, block, method
