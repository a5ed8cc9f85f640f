-- uses: billing_cycles, product_terms
SELECT
    product_id, cycle_time, next_cycle_time, cards,
    (day(next_cycle_time) - 1)::INTEGER AS tail_days,
    tail_days / billing_days * cards * package_gb AS traffic_gb,
    tail_days / billing_days * cards * price_usd AS cost_usd
FROM (
    SELECT product_id, cycle_time, next_cycle_time, count(DISTINCT imsi) AS cards
    FROM cycle_history
    WHERE strftime(cycle_time, '%Y-%m') = '2025-02' AND strftime(next_cycle_time, '%Y-%m') = '2025-03'
    GROUP BY ALL
)
JOIN product_terms USING (product_id)
SEMI JOIN (FROM billing_cycles WHERE cycle_count > 2) USING (product_id)
