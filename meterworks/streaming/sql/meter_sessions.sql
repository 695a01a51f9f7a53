WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) > INTERVAL 90 MINUTES, true) AS starts
    FROM hourly_readings
    WHERE meter_id IS NOT NULL AND ts IS NOT NULL
)
SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows, count(*) - count(kwh) AS n_missing
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY meter_id ORDER BY ts) AS session_no FROM marked)
GROUP BY meter_id, session_no
