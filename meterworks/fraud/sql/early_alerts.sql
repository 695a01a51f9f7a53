WITH placed AS (
    SELECT *, row_number() OVER w AS place, avg(kwh) OVER (w ROWS 89 PRECEDING) AS late_kwh
    FROM readings WINDOW w AS (PARTITION BY meter_id ORDER BY read_on)
), replayed AS (
    SELECT *, late_kwh / nullif(avg(kwh) FILTER (place <= 90) OVER (PARTITION BY meter_id), 0) AS ratio FROM placed
), alerts AS (
    SELECT meter_id, min(read_on) AS alert_on, arg_min(ratio, read_on) AS drop_ratio
    FROM replayed WHERE place >= 180 AND ratio < 0.5 GROUP BY ALL
)
SELECT *, (detected_on - alert_on)::INT AS lead_days
FROM alerts LEFT JOIN (SELECT meter_id, min(detected_on) AS detected_on FROM fraud_cases GROUP BY ALL) USING (meter_id)
