-- uses: metered_records, vendor_network_prices, cheapest_vendor_per_network
SELECT
    mcc, vendor, sum(gb) AS covered_gb, sum(gb * 1024 * price) AS cost_usd, sum(gb) / max(mcc_gb) AS coverage
FROM (
    SELECT *, sum(gb) OVER (PARTITION BY mcc) AS mcc_gb
    FROM metered_records
    WHERE usage_year = 2025 AND usage_month = 3 AND is_local = 0 AND gb > 0
)
JOIN (
    FROM vendor_network_prices UNION ALL SELECT plmn, 'best', best_price FROM cheapest_vendor_per_network
) USING (plmn)
GROUP BY mcc, vendor
