-- uses: three_vendor_prices, band_sheet_best_match
SELECT
    coalesce(known.country, offer.country) AS country,
    coalesce(known.carrier, offer.carrier) AS carrier,
    coalesce(known.country_code, offer.country_code) AS country_code,
    plmn, price_a, price_b, price_c, band_low, band_mid, band_high
FROM three_vendor_prices AS known
FULL JOIN band_sheet_best_match AS offer
    ON known.carrier IS NOT DISTINCT FROM offer.matched_carrier
    AND known.country_code IS NOT DISTINCT FROM offer.country_code
ORDER BY 1 NULLS FIRST
