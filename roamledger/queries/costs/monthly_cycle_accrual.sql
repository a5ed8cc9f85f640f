-- uses: product_terms
SELECT
    product_id, month_start, cards, card_days,
    card_days / cycle_days * package_gb AS traffic_gb,
    card_days / cycle_days * price_usd AS cost_usd
FROM (
    SELECT product_id, date_trunc('month', covered)::DATE AS month_start,
        count(DISTINCT imsi) AS cards, count(*) AS card_days
    FROM (
        SELECT *, unnest(range(cycle_time::DATE, next_cycle_time::DATE, INTERVAL 1 DAY)) AS covered
        FROM (SELECT DISTINCT * FROM cycle_history)
    )
    GROUP BY ALL
)
JOIN product_terms USING (product_id)
JOIN sim_products USING (product_id),
LATERAL (SELECT if(billing_cycle = '1月', day(last_day(month_start)), billing_days) AS cycle_days)
WHERE billable
