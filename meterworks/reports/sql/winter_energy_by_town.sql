SELECT town, segment, count(DISTINCT meter_id) AS n_meters, count(*) AS n_readings,
       coalesce(sum(kwh), 0)::DECIMAL(18, 2) AS total_kwh
FROM readings JOIN meters USING (meter_id) JOIN customers USING (customer_id)
WHERE read_on BETWEEN '2024-12-01' AND '2025-02-28' AND contract_status = 'actif'
GROUP BY ALL
