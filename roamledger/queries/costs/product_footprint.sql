-- Per product in the snapshot: its countries, null counting as one, and its traffic.
-- uses: daily_utilization_snapshot
SELECT
    product_id,
    count(DISTINCT [country_code]) AS countries,
    max(country_code) AS some_country,
    sum(traffic_gb) AS product_traffic_gb
FROM daily_utilization_snapshot
GROUP BY ALL
