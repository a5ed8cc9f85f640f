-- The most sessions are open when the day begins or when one starts, so only those instants are probed.
-- uses: country_records
WITH session AS (
    SELECT DISTINCT *, start_time::DATE AS ds, start_time + to_seconds(duration_s) AS end_time
    FROM country_records
),
probe AS (
    SELECT DISTINCT country_code, ds, unnest([ds::TIMESTAMP, start_time]) AS instant FROM session
),
peak AS (
    SELECT country_code, ds, max(open_sessions) AS peak_sessions
    FROM (
        SELECT probe.*, count(record_id) AS open_sessions
        FROM probe
        LEFT JOIN session
            ON session.country_code = probe.country_code AND start_time <= instant AND instant < end_time
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    country_code, ds, count(*) AS sessions, count(DISTINCT imsi) AS active_cards, sum(gb) AS usage_gb,
    peak_sessions
FROM session JOIN peak USING (country_code, ds)
GROUP BY ALL
