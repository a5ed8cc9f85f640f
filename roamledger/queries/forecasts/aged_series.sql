-- Series rows with the series' length and their position from the end.
-- uses: lag_features
SELECT *,
    count(*) OVER (PARTITION BY country_code, label) AS length,
    row_number() OVER (PARTITION BY country_code, label ORDER BY ds DESC) AS age
FROM lag_features
