-- uses: sheet_country_codes, named_offer_scores
SELECT country, country_code, carrier, price_c, matched_carrier, score
FROM sheet_country_codes
LEFT JOIN (
    FROM named_offer_scores
    WHERE score >= 50
    QUALIFY row_number() OVER (PARTITION BY country, country_code, carrier ORDER BY score DESC, matched_carrier) = 1
) USING (country, country_code, carrier)
