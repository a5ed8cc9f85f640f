-- uses: four_vendor_prices
SELECT DISTINCT ON (plmn) plmn, * EXCLUDE (plmn)
FROM four_vendor_prices
WHERE plmn IS NOT NULL
ORDER BY ALL NULLS FIRST
