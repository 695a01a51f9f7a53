WITH enlarged AS (
    SELECT meter_id, read_on, kwh, r.zone_name
    FROM (FROM readings UNION ALL FROM {{inserted_readings}}) AS r
    JOIN (FROM meters UNION ALL FROM {{inserted_meters}}) USING (meter_id)
    JOIN (FROM customers UNION ALL FROM {{inserted_customers}}) USING (customer_id)
    JOIN (FROM weather UNION ALL FROM {{inserted_weather}}) AS w ON observed_on = read_on AND w.zone_name = r.zone_name
)
SELECT date_trunc('month', read_on)::DATE AS month_start, enlarged.zone_name, count(old.meter_id) AS n_before,
       count(*) AS n_after, coalesce(sum(enlarged.kwh), 0)::DECIMAL(18, 2) AS total_kwh
FROM enlarged LEFT JOIN {{analytic_table}} AS old USING (meter_id, read_on)
GROUP BY ALL
