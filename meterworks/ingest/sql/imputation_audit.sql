SELECT delivered.zone_name, count(*) AS n_delivered, count(origin) AS n_kept,
       count(*) FILTER (origin <> 'measured') AS n_invalid,
       count(*) FILTER (origin = 'meter') AS n_by_meter,
       count(*) FILTER (origin = 'zone') AS n_by_zone,
       count(*) FILTER (origin = 'overall') AS n_by_overall,
       count(*) FILTER (origin = 'zero') AS n_by_zero,
       coalesce(fsum(kept.kwh) FILTER (origin = 'measured'), 0) AS measured_kwh,
       coalesce(fsum(kept.kwh) FILTER (origin <> 'measured'), 0) AS filled_kwh
FROM raw_readings AS delivered LEFT JOIN {{filled_readings}} AS kept USING (line_no)
GROUP BY ALL
