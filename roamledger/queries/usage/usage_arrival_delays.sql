-- uses: metered_records
SELECT *, sum(records) OVER (PARTITION BY ds ORDER BY days_late) / sum(records) OVER (PARTITION BY ds) AS completeness
FROM (
    SELECT
        start_time::DATE AS ds,
        datediff('day', start_time, received_at)::INTEGER AS days_late,
        count(*) AS records,
        sum(gb) AS usage_gb
    FROM metered_records
    GROUP BY ALL
)
