WITH homes AS (SELECT * FROM {{readings_with_energy}} WHERE usage_type = 'residentiel' AND hdd IS NOT NULL)
SELECT *, mean_kwh + kwh_per_hdd * ((SELECT avg(hdd) FROM homes) - mean_hdd) AS normalised_kwh
FROM (
    SELECT zone_name, count(*) AS n_readings, avg(kwh) AS mean_kwh, avg(hdd) AS mean_hdd,
           if(min(hdd) < max(hdd), regr_slope(kwh, hdd), NULL) AS kwh_per_hdd
    FROM homes GROUP BY zone_name
)
