-- Records once per distinct known country of their network.
-- uses: metered_records
SELECT *
FROM metered_records
JOIN (SELECT DISTINCT mcc, country_code FROM network_countries WHERE country_code IS NOT NULL) USING (mcc)
