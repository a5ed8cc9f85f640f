-- uses: pooling_candidates, tier_prices
SELECT
    product_id, country_code, start_gb, finish_gb,
    least(finish_gb - start_gb, volume - below) AS charged_gb,
    usd_per_gb,
    charged_gb * usd_per_gb AS charge_usd
FROM (
    SELECT *,
        round(traffic_gb, 6) AS volume,
        coalesce(sum(finish_gb - start_gb) OVER (
            PARTITION BY product_id, country_code ORDER BY start_gb, finish_gb
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS below
    FROM pooling_candidates JOIN tier_prices USING (product_id, country_code)
    WHERE finish_gb >= start_gb
)
WHERE start_gb < volume AND below < volume
