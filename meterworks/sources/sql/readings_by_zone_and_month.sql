SELECT zone_name, date_trunc('month', read_on)::DATE AS month_start, count(*) AS n_readings,
       count(*) - count(kwh) AS n_missing_kwh, count(DISTINCT meter_id) AS n_meters,
       coalesce(sum(kwh), 0)::DECIMAL(18, 2) AS total_kwh
FROM readings
GROUP BY ALL
