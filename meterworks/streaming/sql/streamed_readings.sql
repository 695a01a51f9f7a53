SELECT meter_id, read_on, round(exact_kwh, 2)::DECIMAL(8, 2) AS kwh, zone_name
FROM {{parsed_readings}} ANTI JOIN readings USING (meter_id, read_on)
WHERE read_on IS NOT NULL
  AND meter_id IN (SELECT meter_id FROM meters UNION SELECT meter_id FROM {{inserted_meters}})
  AND (zone_name IS NULL OR zone_name IN {{known_zones}})
  AND coalesce(round(exact_kwh, 2), 0) < 1000000
QUALIFY line_no = min(line_no) OVER (PARTITION BY meter_id, read_on)
