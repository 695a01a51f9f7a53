SELECT zone_name, date_trunc('hour', ts) AS hour_start, count(*) AS n_values, sum(kwh)::DECIMAL(18, 3) AS total_kwh
FROM (SELECT DISTINCT * FROM hourly_readings WHERE ts IS NOT NULL AND kwh >= 0) JOIN meters USING (meter_id)
GROUP BY ALL
