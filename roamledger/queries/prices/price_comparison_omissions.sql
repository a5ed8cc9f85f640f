-- uses: four_vendor_prices, listed_codes, code_list_first_match
SELECT
    hidden.*,
    if(EXISTS (FROM code_list_first_match WHERE matched_plmn = hidden.plmn), 'later_row', 'later_code') AS reason,
    row_id AS list_row_id, offer.country AS list_country, offer.carrier AS list_carrier, offer.price AS price_e,
    len([1 FOR rival IN [price_a, price_b, price_c, hidden.band_low] IF rival > 0 AND rival < offer.price]) > 0
        AS undercuts
FROM (
    FROM four_vendor_prices
    EXCEPT
    SELECT country, carrier, country_code, matched_plmn, price_a, price_b, price_c, band_low, band_mid, band_high
    FROM code_list_first_match
) AS hidden
JOIN (SELECT code, min(row_id) AS row_id FROM listed_codes WHERE is_list_offer GROUP BY code) ON code = hidden.plmn
JOIN price_sheets AS offer USING (row_id)
