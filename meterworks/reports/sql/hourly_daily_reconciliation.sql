SELECT meter_id, read_on, n_hours, hourly_kwh, kwh AS daily_kwh,
       CASE WHEN kwh IS NULL THEN 'no_daily' WHEN n_hours < 24 THEN 'incomplete'
            WHEN abs(hourly_kwh - kwh) <= 0.02 THEN 'agrees' ELSE 'differs' END AS verdict
FROM (
    SELECT meter_id, hour_start::DATE AS read_on, count(*)::INT AS n_hours, sum(kwh)::DECIMAL(18, 3) AS hourly_kwh
    FROM {{meter_hours}} GROUP BY ALL
) LEFT JOIN readings USING (meter_id, read_on)
