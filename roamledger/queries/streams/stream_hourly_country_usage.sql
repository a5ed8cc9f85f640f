-- uses: metered_records
SELECT
    country_code,
    date_trunc('hour', start_time) AS hour_start,
    count(*) AS records,
    count(*) FILTER (is_local = 0) AS roaming_records,
    sum(gb) AS usage_gb
FROM (SELECT DISTINCT * FROM metered_records)
LEFT JOIN (SELECT DISTINCT mcc, country_code FROM network_countries WHERE country_code IS NOT NULL) USING (mcc)
GROUP BY ALL
