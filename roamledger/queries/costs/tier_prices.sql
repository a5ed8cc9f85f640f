-- uses: fee_tier_networks
SELECT product_id, country_code, start_gb, finish_gb, avg(usd_per_gb) AS usd_per_gb
FROM (
    SELECT *
    FROM fee_tier_networks JOIN (SELECT fee_id, flux_start_val, flux_fee FROM fee_tiers) USING (fee_id)
    QUALIFY flux_fee IS NOT DISTINCT FROM max(flux_fee) OVER (PARTITION BY product_id, country_code, flux_start_val)
)
GROUP BY ALL
