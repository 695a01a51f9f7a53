SELECT * EXCLUDE (rounded_kwh) FROM {{filled_readings}}
