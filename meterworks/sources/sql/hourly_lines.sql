SELECT nullif(meter_id, '') AS meter_id, date_trunc('second', ts) AS ts, kwh FROM hourly_readings
