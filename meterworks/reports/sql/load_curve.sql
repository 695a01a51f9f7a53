SELECT hour(ts)::INT AS hour_no, usage_type, count(kwh) AS n_values, avg(kwh) AS mean_kwh
FROM hourly_readings JOIN (SELECT DISTINCT meter_id, usage_type FROM {{analytic_table}}) USING (meter_id)
WHERE ts IS NOT NULL
GROUP BY ALL
