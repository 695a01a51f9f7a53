SELECT meter_id, read_on, rounded_kwh::DECIMAL(8, 2) AS kwh, zone_name
FROM {{filled_readings}} ANTI JOIN readings USING (meter_id, read_on)
WHERE read_on IS NOT NULL
  AND meter_id IN (SELECT meter_id FROM meters UNION SELECT meter_id FROM {{inserted_meters}})
  AND (zone_name IS NULL OR zone_name IN {{known_zones}})
  AND rounded_kwh < 1000000
