SELECT
    fee_id, product_id, mcc, country_code,
    if(flux_start_val < 0, 0, flux_start_val) AS start_gb,
    if(flux_finish_val < 0, 999999999, flux_finish_val) AS finish_gb,
    flux_fee * settle_accounts_rate * if(flux_unit = 'MB', 1024, 1) AS usd_per_gb
FROM (SELECT *, unnest(string_split(mccs, ',')) AS mcc FROM fee_tiers)
LEFT JOIN network_countries USING (mcc)
LEFT JOIN sim_products USING (product_id)
