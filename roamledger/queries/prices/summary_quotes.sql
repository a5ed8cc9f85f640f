-- The price summary with one row per vendor, priced or not.
-- uses: four_vendor_prices
SELECT
    country_code, carrier, plmn,
    unnest(['a', 'b', 'c', 'd']) AS vendor,
    unnest([price_a, price_b, price_c, band_low]) AS price
FROM four_vendor_prices
