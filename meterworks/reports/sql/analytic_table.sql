SELECT meter_id, read_on, kwh, readings.zone_name, usage_type, heating_type, kva, segment, area_m2, household_size,
       temp_mean, hdd, month(read_on)::INT AS month_no, year(read_on)::INT AS year_no,
       (isodow(read_on) - 1)::INT AS weekday_no, isodow(read_on) >= 6 AS is_weekend,
       CASE WHEN month(read_on) IN (12, 1, 2) THEN 'Hiver' WHEN month(read_on) IN (3, 4, 5) THEN 'Printemps'
            WHEN month(read_on) IN (6, 7, 8) THEN 'Ete' ELSE 'Automne' END AS season
FROM readings
JOIN meters USING (meter_id)
JOIN customers USING (customer_id)
JOIN weather ON observed_on = read_on AND weather.zone_name = readings.zone_name
