-- uses: roaming_traffic_allocation, local_usage_top_country, purchased_traffic
SELECT
    product_id, usage_gb, traffic_gb,
    if(is_fixed, 'GU', country_code) AS country_code,
    if(is_fixed, 'Guam & Saipan', description) AS description,
    if(is_fixed, '关岛塞班', country_name) AS country_name,
    2025 AS snap_year, 3 AS snap_month, 20 AS snap_day
FROM (
    SELECT *, product_id IN ('60011417', '60011613') AS is_fixed
    FROM (
        SELECT product_id, country_code, usage_gb, traffic_gb FROM roaming_traffic_allocation
        UNION ALL
        SELECT product_id, top_country, usage_gb, purchased_gb
        FROM local_usage_top_country LEFT JOIN purchased_traffic USING (product_id)
    )
)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (mcc) FROM network_countries) USING (country_code)
