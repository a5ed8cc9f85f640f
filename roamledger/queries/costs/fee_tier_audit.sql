-- uses: tier_prices
WITH valid AS (
    SELECT *,
        coalesce(max(finish_gb) OVER (
            PARTITION BY product_id, country_code ORDER BY start_gb, finish_gb
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS reach
    FROM tier_prices
    WHERE finish_gb >= start_gb
)
SELECT
    product_id, country_code,
    count(*) AS tiers,
    count(*) - count(reach) AS invalid_tiers,
    count(*) FILTER (start_gb > reach) AS gap_tiers,
    count(*) FILTER (start_gb < reach) AS overlapping_tiers,
    count(reach) - count(valid.usd_per_gb) AS unpriced_tiers,
    count(reach) FILTER (finish_gb >= 999999999) > 0 AS open_ended,
    open_ended AND invalid_tiers + gap_tiers + overlapping_tiers + unpriced_tiers = 0 AS sound
FROM tier_prices LEFT JOIN valid USING (product_id, country_code, start_gb, finish_gb)
WHERE product_id IS NOT NULL AND country_code IS NOT NULL
GROUP BY product_id, country_code
