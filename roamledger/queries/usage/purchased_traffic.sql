-- uses: paid_cards, billing_cycles, accrued_cycles, product_terms
SELECT product_id, 'few' AS cycle_class, cards, package_gb * cards * cycle_ratio AS purchased_gb
FROM (SELECT product_id, count(DISTINCT imsi) AS cards FROM paid_cards GROUP BY ALL)
JOIN product_terms USING (product_id)
SEMI JOIN (FROM billing_cycles WHERE cycle_count <= 2) USING (product_id)
UNION ALL
SELECT product_id, 'many', sum(cards)::BIGINT, sum(traffic_gb) FROM accrued_cycles GROUP BY product_id
