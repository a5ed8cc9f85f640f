-- uses: accrued_cycles
SELECT product_id, count(*) AS cycles, sum(traffic_gb) AS traffic_gb, sum(cost_usd) AS cost_usd
FROM accrued_cycles
WHERE traffic_gb > 0
GROUP BY ALL
