-- uses: listed_codes, network_price_lookup
SELECT
    row_id AS list_row_id, offer.carrier AS list_carrier, offer.plmn, offer.price AS price_e,
    matched_plmn, known.* EXCLUDE (plmn)
FROM price_sheets AS offer
LEFT JOIN (
    SELECT row_id, arg_min(code, place) AS matched_plmn
    FROM listed_codes JOIN network_price_lookup ON plmn = code
    GROUP BY ALL
) USING (row_id)
LEFT JOIN network_price_lookup AS known ON known.plmn = matched_plmn
WHERE sheet = 'e' AND offer.carrier <> 'Not Found'
