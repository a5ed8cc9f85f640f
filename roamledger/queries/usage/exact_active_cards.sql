-- The counts that approx_active_cards estimates.
-- uses: country_records
WITH seen AS (
    SELECT DISTINCT country_code, start_time::DATE AS ds, imsi FROM country_records WHERE imsi IS NOT NULL
)
SELECT
    today.country_code,
    today.ds,
    count(DISTINCT imsi) FILTER (seen.ds = today.ds) AS day_cards,
    count(DISTINCT imsi) AS month_cards
FROM (SELECT DISTINCT country_code, ds FROM seen) AS today
JOIN seen ON seen.country_code = today.country_code AND seen.ds BETWEEN date_trunc('month', today.ds) AND today.ds
GROUP BY ALL
