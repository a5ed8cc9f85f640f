-- Records of billable products, once per row of their network.
-- uses: metered_records, product_terms
SELECT record.*, network.country_code
FROM metered_records AS record
JOIN product_terms USING (product_id)
JOIN network_countries AS network USING (mcc)
WHERE billable
