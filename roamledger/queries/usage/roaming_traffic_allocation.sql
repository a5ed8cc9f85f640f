-- uses: roaming_usage_by_country, product_usage_total, purchased_traffic
SELECT
    product_id, country_code, roaming.usage_gb, cards,
    if(bought.purchased_gb = 0, roaming.usage_gb, bought.purchased_gb) AS purchased_gb,
    coalesce(total.usage_gb / nullif(bought.purchased_gb, 0), 1) AS utilization,
    roaming.usage_gb / nullif(utilization, 0) AS traffic_gb
FROM roaming_usage_by_country AS roaming
JOIN purchased_traffic AS bought USING (product_id)
JOIN product_usage_total AS total USING (product_id)
