-- Scores every pair in a country, in the same way as named_offer_scores.
-- uses: band_offer, three_vendor_prices
WITH spelt AS (
    SELECT *,
        list_reduce([carrier, country, country_code], lambda rest, token: if(
            contains(rest, token),
            regexp_replace(replace(rest, token, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
            rest
        )) AS clean_name,
        string_split(lower(clean_name), '') AS letters
    FROM (
        SELECT row_id, country, country_code, carrier FROM band_offer
        UNION
        SELECT NULL, country, country_code, carrier FROM three_vendor_prices
    )
    WHERE clean_name <> ''
),
pair AS (
    SELECT
        offer.row_id, country_code, known.carrier AS matched_carrier,
        flatten([
            [[place] FOR place IN range(len(known.letters), 0, -1) IF known.letters[place] = letter]
            FOR letter IN offer.letters
        ]) AS places,
        len(offer.letters) + len(known.letters) AS lengths
    FROM spelt AS offer JOIN spelt AS known USING (country_code)
    WHERE offer.row_id IS NOT NULL AND known.row_id IS NULL AND list_has_any(offer.letters, known.letters)
)
SELECT *,
    200 * len(list_reduce(places, lambda tops, card:
        [top FOR top IN tops IF top < card[1]] || card || [top FOR top IN tops IF top >= card[1]][2:]
    )) / lengths AS score
FROM pair
