-- The snapshot of each run date from the records received before it, and that of the last from all records.
-- uses: billable_records, product_terms
WITH run AS (
    SELECT run_date::DATE AS run_date, sees_all, date_trunc('month', run_date) AS month_start,
        day(last_day(run_date)) AS month_days
    FROM (
        SELECT unnest(generate_series(DATE '2025-02-02', DATE '2025-03-21', INTERVAL 1 DAY)), false
        UNION ALL
        SELECT DATE '2025-03-21', true
    ) AS runs (run_date, sees_all)
),
current_card AS (
    SELECT *, count(DISTINCT (cycle_time, cycle_end_time)) OVER (PARTITION BY run_date, product_id) > 2 AS is_many
    FROM (
        SELECT DISTINCT run_date, month_start, month_days, product_id, imsi, cycle_time, cycle_end_time
        FROM card_billing
        JOIN card_cycles USING (imsi)
        JOIN run ON concat(datediff('month', month_start, cycle_time), ' to ',
                           datediff('month', month_start, cycle_end_time)) IN ('-1 to 0', '0 to 0', '0 to 1')
    )
),
paid_days AS (
    SELECT DISTINCT run_date, product_id, imsi, month_days AS days FROM current_card WHERE NOT is_many
    UNION ALL
    SELECT run_date, product_id, imsi,
        if(cycle_time < month_start, day(cycle_end_time), month_days + 1 - day(cycle_time))
    FROM current_card
    WHERE is_many AND run_date BETWEEN cycle_time::DATE AND cycle_end_time::DATE
    UNION ALL
    SELECT run_date, product_id, imsi, day(next_cycle_time) - 1
    FROM (SELECT DISTINCT * FROM cycle_history)
    JOIN (SELECT DISTINCT run_date, month_start, product_id FROM current_card WHERE is_many) USING (product_id)
    WHERE datediff('month', month_start, cycle_time) = -1 AND datediff('month', month_start, next_cycle_time) = 0
),
bought AS (
    SELECT run_date, product_id, true AS was_bought,
        card_days / if(billing_cycle = '1月', day(last_day(run_date)), billing_days) * package_gb AS purchased_gb
    FROM (SELECT run_date, product_id, sum(days) AS card_days FROM paid_days GROUP BY ALL)
    JOIN product_terms USING (product_id)
    JOIN sim_products USING (product_id)
),
used AS (
    SELECT *, sum(usage_gb) OVER (PARTITION BY run_date, sees_all, product_id) AS product_gb
    FROM (
        SELECT run_date, sees_all, product_id, country_code, is_local, sum(gb) AS usage_gb
        FROM billable_records JOIN run ON usage_year = year(run_date) AND usage_month = month(run_date)
        WHERE sees_all OR received_at < run_date
        GROUP BY ALL
    )
    LEFT JOIN bought USING (run_date, product_id)
),
allocated AS (
    SELECT run_date, sees_all, product_id, country_code, usage_gb,
        usage_gb / nullif(coalesce(product_gb / nullif(purchased_gb, 0), 1), 0) AS traffic_gb
    FROM used
    WHERE is_local = 0 AND was_bought
    UNION ALL
    SELECT run_date, sees_all, product_id,
        first(country_code ORDER BY usage_gb DESC NULLS LAST, country_code DESC NULLS LAST),
        sum(usage_gb), max(purchased_gb)
    FROM used
    WHERE is_local = 1
    GROUP BY run_date, sees_all, product_id
)
SELECT allocated.* REPLACE (if(product_id IN ('60011417', '60011613'), 'GU', country_code) AS country_code)
FROM allocated LEFT JOIN (SELECT DISTINCT * EXCLUDE (mcc) FROM network_countries) USING (country_code)
