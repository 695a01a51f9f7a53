SELECT date_trunc('month', read_on)::DATE AS month_start,
       CASE WHEN m.meter_id IS NULL THEN 'no_meter' WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN r.zone_name IS NULL THEN 'no_zone' WHEN observed_on IS NULL THEN 'no_weather'
            ELSE 'joined' END AS outcome,
       count(*) AS n_readings, count(*) - count(kwh) AS n_missing_kwh,
       count(*) FILTER (r.zone_name <> m.zone_name) AS n_zone_differs,
       coalesce(sum(kwh), 0)::DECIMAL(18, 2) AS total_kwh
FROM readings AS r
LEFT JOIN meters AS m USING (meter_id)
LEFT JOIN customers AS c USING (customer_id)
LEFT JOIN weather AS w ON observed_on = read_on AND w.zone_name = r.zone_name
GROUP BY ALL
