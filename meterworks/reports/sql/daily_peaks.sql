SELECT zone_name, hour_start::DATE AS read_on, count(*)::INT AS n_hours,
       first(hour(hour_start) ORDER BY load_kwh DESC, hour_start)::INT AS peak_hour,
       max(load_kwh)::DECIMAL(18, 3) AS peak_kwh,
       first(n_meters ORDER BY load_kwh DESC, hour_start) AS n_meters,
       avg(load_kwh) / nullif(max(load_kwh), 0) AS load_factor
FROM {{zone_hours}}
GROUP BY 1, 2
