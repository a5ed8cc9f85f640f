-- Each vendor's lowest price per well-formed network code.
-- uses: summary_quotes, listed_codes
SELECT code AS plmn, vendor, min(price) AS price
FROM (
    SELECT regexp_replace(plmn, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS code, vendor, price
    FROM summary_quotes
    UNION ALL
    SELECT code, 'e', price FROM listed_codes WHERE is_list_offer
)
WHERE price > 0 AND regexp_full_match(code, '[0-9]+')
GROUP BY ALL
