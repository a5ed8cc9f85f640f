SELECT DISTINCT
    coalesce(house_name, country) AS country,
    coalesce(house_code, country_code) AS country_code,
    carrier,
    price AS price_c
FROM price_sheets
LEFT JOIN (
    VALUES
        ('British Virgin Islands', 'Virgin Islands British', 'VG'),
        ('Hong Kong', 'CN HongKong', 'HK'),
        ('Saint Lucia', 'Saint Lucia', 'LC'),
        ('Taiwan', 'CN Taiwan', 'TW'),
        ('United States', 'America', 'US')
) AS aliases (country, house_name, house_code) USING (country)
LEFT JOIN network_countries ON description = country
WHERE sheet = 'c'
