SELECT meter_id, zone_name, date_trunc('hour', ts) AS hour_start, max(kwh) AS kwh
FROM hourly_readings JOIN meters USING (meter_id)
WHERE ts IS NOT NULL AND kwh >= 0
GROUP BY ALL
