-- Cards of billable products with a cycle that touches March 2025.
-- uses: product_terms
SELECT DISTINCT product_id, imsi, cycle_time, cycle_end_time
FROM card_billing
JOIN card_cycles USING (imsi)
JOIN product_terms USING (product_id)
WHERE billable
  AND strftime(cycle_time, '%Y-%m') || ' to ' || strftime(cycle_end_time, '%Y-%m')
      IN ('2025-02 to 2025-03', '2025-03 to 2025-03', '2025-03 to 2025-04')
