SELECT meter_id, count(*) AS n_days,
       if(min(hdd) < max(hdd), regr_intercept(kwh, hdd), NULL) AS base_kwh,
       if(min(hdd) < max(hdd), regr_slope(kwh, hdd), NULL) AS kwh_per_hdd,
       if(min(hdd) < max(hdd) AND min(kwh) < max(kwh), corr(kwh, hdd), NULL) AS correlation
FROM readings JOIN weather ON observed_on = read_on AND weather.zone_name = readings.zone_name
WHERE kwh IS NOT NULL AND hdd IS NOT NULL
GROUP BY meter_id
HAVING count(*) > 10
