SELECT DISTINCT row_id, country_code, country, carrier, band_low, band_mid, band_high
FROM price_sheets LEFT JOIN network_countries ON description = country
WHERE sheet = 'd'
