SELECT coalesce(sum(kwh), 0)::DECIMAL(18, 2) AS total_kwh, avg(kwh) AS mean_kwh, count(*) AS n_readings FROM readings
