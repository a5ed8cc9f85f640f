-- uses: metered_records, product_terms
SELECT
    product_id,
    count(*) AS cycles,
    count(*) FILTER (cycle_gb > package_gb) AS over_cycles,
    sum(cycle_gb) AS usage_gb,
    sum(greatest(package_gb - cycle_gb, 0)) AS unused_gb,
    sum(greatest(cycle_gb - package_gb, 0)) AS excess_gb
FROM (
    SELECT ended.*, coalesce(sum(gb), 0) AS cycle_gb
    FROM (SELECT DISTINCT * FROM cycle_history) AS ended
    LEFT JOIN (SELECT DISTINCT * FROM metered_records) AS record
        ON record.imsi = ended.imsi AND cycle_time <= start_time AND start_time < next_cycle_time
    WHERE cycle_time >= DATE '2025-02-01' AND next_cycle_time > cycle_time
    GROUP BY ALL
)
JOIN product_terms USING (product_id)
WHERE billable AND package_gb > 0
GROUP BY product_id
