-- uses: band_offer, band_offer_scores
SELECT band_offer.*, matched_carrier, score
FROM band_offer
LEFT JOIN (
    FROM band_offer_scores
    WHERE score >= 60
    QUALIFY row_number() OVER (PARTITION BY row_id, country_code ORDER BY score DESC, matched_carrier) = 1
) USING (row_id, country_code)
