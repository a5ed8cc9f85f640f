-- uses: summary_quotes
SELECT
    country_code, vendor,
    count(price) AS carriers,
    count(price) / count(*) AS coverage,
    min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM (
    SELECT country_code, carrier, vendor, min(price) FILTER (price > 0) AS price
    FROM summary_quotes
    WHERE country_code IS NOT NULL AND carrier IS NOT NULL
    GROUP BY ALL
)
GROUP BY country_code, vendor
HAVING carriers > 0
