-- uses: network_price_merge, carrier_best_match
SELECT
    coalesce(known.country, offer.country) AS country,
    coalesce(known.carrier, offer.carrier) AS carrier,
    coalesce(known.country_code, offer.country_code) AS country_code,
    plmn, price_a, price_b, price_c
FROM network_price_merge AS known
FULL JOIN carrier_best_match AS offer
    ON known.carrier IS NOT DISTINCT FROM offer.matched_carrier
    AND known.country_code IS NOT DISTINCT FROM if(offer.score IS NULL, NULL, offer.country_code)
