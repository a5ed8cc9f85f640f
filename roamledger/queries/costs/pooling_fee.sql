-- uses: pooling_tier_charges, pooling_candidates
SELECT product_id, country_code, traffic_gb, sum(charge_usd) AS cost_usd
FROM pooling_tier_charges JOIN pooling_candidates USING (product_id, country_code)
GROUP BY ALL
HAVING cost_usd > 0 AND count(usd_per_gb) = count(*)
