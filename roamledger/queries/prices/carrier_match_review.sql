-- uses: named_offer_scores, band_offer, band_offer_scores
WITH rival AS (
    SELECT 'c' AS sheet, country, country_code, carrier, matched_carrier, max(score) AS score
    FROM named_offer_scores
    WHERE score >= 50
    GROUP BY ALL
    UNION ALL
    SELECT 'd', country, country_code, carrier, matched_carrier, max(score)
    FROM band_offer_scores JOIN band_offer USING (row_id, country_code)
    WHERE score >= 60
    GROUP BY ALL
),
winner AS (
    SELECT *, lead(matched_carrier) OVER ranking AS next_carrier, lead(score) OVER ranking AS next_score
    FROM rival
    WINDOW ranking AS (PARTITION BY sheet, country, country_code, carrier ORDER BY score DESC, matched_carrier)
    QUALIFY row_number() OVER ranking = 1
)
SELECT *, score < max(score) OVER (PARTITION BY sheet, country_code, matched_carrier) AS outscored
FROM winner
QUALIFY score < 100
