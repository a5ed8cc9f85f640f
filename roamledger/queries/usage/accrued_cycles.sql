-- For products with many cycles: those that cover 2025-03-21, and the tails of ended ones.
-- uses: billing_cycles, history_cycle_tails
SELECT product_id, cards, traffic_gb, cost_usd
FROM billing_cycles
WHERE cycle_count > 2 AND DATE '2025-03-21' BETWEEN cycle_time::DATE AND cycle_end_time::DATE
UNION ALL
SELECT product_id, cards, traffic_gb, cost_usd FROM history_cycle_tails
