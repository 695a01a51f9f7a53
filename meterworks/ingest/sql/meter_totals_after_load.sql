SELECT meter_id, count(*) AS n_readings, min(read_on) AS first_on, max(read_on) AS last_on,
       coalesce(sum(kwh), 0)::DECIMAL(18, 2) AS total_kwh
FROM (FROM readings UNION ALL FROM {{inserted_readings}})
GROUP BY ALL
