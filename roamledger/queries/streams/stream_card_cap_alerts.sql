-- uses: metered_records
SELECT DISTINCT ON (imsi, usage_year, usage_month)
    imsi, usage_year, usage_month, record_id AS crossed_record_id, start_time AS crossed_at, usage_gb
FROM (
    SELECT *,
        sum(gb) OVER card AS usage_gb,
        sum(gb) OVER (card ORDER BY start_time, record_id) AS so_far
    FROM (SELECT DISTINCT * FROM metered_records WHERE imsi IS NOT NULL AND gb > 0)
    WINDOW card AS (PARTITION BY imsi, usage_year, usage_month)
)
WHERE so_far > 60
ORDER BY start_time, record_id
