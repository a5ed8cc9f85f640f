-- Every trimmed piece of the code lists of sheets b and e, with its position.
SELECT * EXCLUDE (piece), regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS code
FROM (
    SELECT
        row_id, price, coalesce(sheet = 'e' AND carrier <> 'Not Found', false) AS is_list_offer,
        unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(plmn, if(sheet = 'b', '/', ',')) AS pieces FROM price_sheets)
    WHERE sheet IN ('b', 'e')
)
