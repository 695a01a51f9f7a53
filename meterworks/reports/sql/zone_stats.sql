SELECT zone_name, coalesce(sum(kwh), 0)::DECIMAL(18, 2) AS total_kwh, avg(kwh) AS mean_kwh, max(kwh) AS peak_kwh,
       first(read_on ORDER BY kwh DESC, read_on DESC) FILTER (kwh IS NOT NULL) AS peak_on
FROM {{known_zones}} LEFT JOIN readings USING (zone_name)
GROUP BY zone_name
