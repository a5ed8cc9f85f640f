-- uses: regular_cost_few_cycles, regular_cost_many_cycles
SELECT product_id, traffic_gb, cost_usd FROM regular_cost_few_cycles
UNION
SELECT product_id, traffic_gb, cost_usd FROM regular_cost_many_cycles
