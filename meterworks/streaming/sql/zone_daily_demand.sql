SELECT readings.zone_name, read_on, count(*) AS n_readings, sum(kwh)::DECIMAL(18, 2) AS total_kwh,
       max(kwh) AS peak_kwh, hdd
FROM readings LEFT JOIN weather ON observed_on = read_on AND weather.zone_name = readings.zone_name
WHERE kwh IS NOT NULL AND readings.zone_name IS NOT NULL
GROUP BY ALL
