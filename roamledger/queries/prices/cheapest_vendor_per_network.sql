-- uses: vendor_network_prices
SELECT
    plmn, len(vendors) AS vendor_count,
    vendors[1] AS best_vendor, prices[1] AS best_price, vendors[2] AS next_vendor, prices[2] AS next_price
FROM (
    SELECT plmn, list(vendor ORDER BY price, vendor) AS vendors, list(price ORDER BY price) AS prices
    FROM vendor_network_prices
    GROUP BY plmn
)
