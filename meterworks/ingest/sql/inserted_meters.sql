SELECT * EXCLUDE (line_no)
FROM (SELECT * FROM raw_meters QUALIFY count(*) OVER (PARTITION BY meter_id) = 1)
ANTI JOIN meters USING (meter_id)
WHERE length(meter_id) <= 12
  AND customer_id IN (SELECT customer_id FROM customers UNION SELECT customer_id FROM {{inserted_customers}})
  AND zone_name IN {{known_zones}}
  AND usage_type IN ('residentiel', 'professionnel', 'industriel')
  AND kva IN (6, 9, 12, 36, 120, 250)
  AND coalesce(heating_type, 'autre') IN ('electrique', 'gaz', 'reseau_chaleur', 'autre')
  AND meter_type IN ('communicant', 'ancien')
  AND contract_status IN ('actif', 'resilie')
