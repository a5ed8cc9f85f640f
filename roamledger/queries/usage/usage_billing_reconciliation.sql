-- uses: metered_records
WITH record AS (SELECT DISTINCT * FROM metered_records),
billed AS (
    SELECT record_id, cycle_history.product_id AS billed_id, true AS in_cycle
    FROM record JOIN cycle_history USING (imsi)
    WHERE cycle_time <= start_time AND start_time < next_cycle_time
    UNION
    SELECT record_id, card_billing.product_id, true
    FROM record JOIN card_cycles USING (imsi) LEFT JOIN card_billing USING (imsi)
    WHERE start_time BETWEEN cycle_time AND cycle_end_time
),
card AS (
    SELECT imsi, true AS is_known FROM card_billing
    UNION SELECT imsi, true FROM card_cycles
    UNION SELECT imsi, true FROM cycle_history
),
judged AS (
    SELECT record_id, imsi, usage_year, usage_month, product_id, gb,
        CASE
            WHEN count(is_known) = 0 THEN 'unknown_card'
            WHEN count(in_cycle) = 0 THEN 'no_cycle'
            WHEN count(billed_id) = 0 THEN 'no_product'
            WHEN count(*) FILTER (billed_id = product_id) = 0 THEN 'other_product'
            WHEN count(billed_id) > 1 THEN 'several_products'
            ELSE 'matched'
        END AS finding
    FROM record LEFT JOIN card USING (imsi) LEFT JOIN billed USING (record_id)
    GROUP BY ALL
)
SELECT
    usage_year, usage_month, product_id, finding,
    count(*) AS records, count(DISTINCT imsi) AS cards, sum(gb) AS usage_gb
FROM judged
GROUP BY ALL
