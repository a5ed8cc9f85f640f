SELECT country, country_code, plmn, carrier, price_a, price_b, network_types
FROM (
    SELECT
        coalesce(a.country, b.country) AS country,
        coalesce(a.plmn, b.code) AS plmn,
        coalesce(a.carrier, b.carrier) AS carrier,
        a.price AS price_a,
        round(b.price * 0.13::DOUBLE, 5) AS price_b,
        b.network_types
    FROM (SELECT DISTINCT country, carrier, plmn, price FROM price_sheets WHERE sheet = 'a') AS a
    FULL JOIN (SELECT *, unnest(string_split(plmn, '/')) AS code FROM price_sheets WHERE sheet = 'b') AS b
        ON a.plmn = b.code
)
LEFT JOIN (SELECT DISTINCT * FROM country_spellings) USING (country)
