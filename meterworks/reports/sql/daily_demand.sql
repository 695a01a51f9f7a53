SELECT read_on, count(*) AS n_readings, sum(kwh)::DOUBLE / 1000 AS mwh, avg(temp_mean) AS mean_temp,
       avg(hdd) AS mean_hdd, season
FROM {{readings_with_energy}}
GROUP BY ALL
