-- uses: four_vendor_prices, listed_codes
SELECT * FROM four_vendor_prices
WHERE NOT EXISTS (FROM listed_codes WHERE is_list_offer AND code = plmn)
