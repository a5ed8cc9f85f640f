-- uses: paid_cards, product_terms
SELECT
    product_id, cycle_time, cycle_end_time, cards,
    if(cycle_time < DATE '2025-03-01', day(cycle_end_time), 32 - day(cycle_time))::INTEGER AS active_days,
    active_days / billing_days * cards * package_gb AS traffic_gb,
    active_days / billing_days * cards * price_usd AS cost_usd,
    count(*) OVER (PARTITION BY product_id) AS cycle_count
FROM (SELECT product_id, cycle_time, cycle_end_time, count(*) AS cards FROM paid_cards GROUP BY ALL)
JOIN product_terms USING (product_id)
