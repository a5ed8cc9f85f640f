-- uses: network_price_merge, sheet_country_codes
SELECT DISTINCT
    side, country, country_code, carrier,
    list_reduce(
        [carrier, country, country_code] || fillers,
        lambda rest, token: if(
            contains(rest, token),
            regexp_replace(replace(rest, token, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
            rest
        )
    ) AS clean_name
FROM (
    SELECT 'ab' AS side, country, country_code, carrier, ['Communications'] AS fillers FROM network_price_merge
    UNION ALL
    SELECT 'c', country, country_code, carrier, ['Communications Inc. ', 'Reliance'] FROM sheet_country_codes
)
