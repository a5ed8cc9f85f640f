-- Scores every pair in a country. The longest common subsequence is the longest increasing run among
-- the places in one name of the other's letters, which the reduction finds by patience sorting.
-- uses: sheet_country_codes, carrier_name_cleanup
WITH spelt AS (
    SELECT *, string_split(lower(clean_name), '') AS letters FROM carrier_name_cleanup WHERE clean_name <> ''
),
pair AS (
    SELECT
        offer.country, country_code, offer.carrier, known.carrier AS matched_carrier,
        flatten([
            [[place] FOR place IN range(len(known.letters), 0, -1) IF known.letters[place] = letter]
            FOR letter IN offer.letters
        ]) AS places,
        len(offer.letters) + len(known.letters) AS lengths
    FROM spelt AS offer JOIN spelt AS known USING (country_code)
    WHERE offer.side = 'c' AND known.side = 'ab' AND list_has_any(offer.letters, known.letters)
)
SELECT *,
    200 * len(list_reduce(places, lambda tops, card:
        [top FOR top IN tops IF top < card[1]] || card || [top FOR top IN tops IF top >= card[1]][2:]
    )) / lengths AS score
FROM pair
