WITH cells AS (
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no))::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (customer_id, segment, town, postal_code))
    UNION ALL BY NAME
    SELECT 'raw_meters' AS table_name, *
    FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no))::VARCHAR FROM raw_meters)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        meter_id, customer_id, zone_name, usage_type, kva, heating_type, meter_type, contract_status))
    UNION ALL BY NAME
    SELECT 'raw_weather' AS table_name, *
    FROM (SELECT line_no, observed_on::VARCHAR AS observed_on, zone_name FROM raw_weather)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (observed_on, zone_name))
    UNION ALL BY NAME
    SELECT 'raw_readings' AS table_name, *
    FROM (SELECT line_no, meter_id, read_on::VARCHAR AS read_on, zone_name FROM raw_readings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (meter_id, read_on, zone_name))
)
SELECT table_name, line_no, column_name, 'missing' AS rule_name FROM cells
WHERE cell IS NULL AND column_name <> 'heating_type' AND (table_name, column_name) <> ('raw_readings', 'zone_name')
UNION ALL
SELECT table_name, line_no, column_name, 'too_long' FROM cells
WHERE length(cell) > CASE column_name
    WHEN 'customer_id' THEN 10 WHEN 'postal_code' THEN 10 WHEN 'meter_id' THEN 12 WHEN 'town' THEN 50
    WHEN 'zone_name' THEN if(table_name = 'raw_meters', 30, 50) ELSE 20 END
UNION ALL
SELECT table_name, line_no, column_name, 'not_listed' FROM cells
WHERE NOT CASE column_name
    WHEN 'segment' THEN cell IN ('particulier', 'petit_pro', 'entreprise', 'collectivite')
    WHEN 'zone_name' THEN cell IN {{known_zones}}
    WHEN 'usage_type' THEN cell IN ('residentiel', 'professionnel', 'industriel')
    WHEN 'kva' THEN cell IN ('6', '9', '12', '36', '120', '250')
    WHEN 'heating_type' THEN cell IN ('electrique', 'gaz', 'reseau_chaleur', 'autre')
    WHEN 'meter_type' THEN cell IN ('communicant', 'ancien')
    WHEN 'contract_status' THEN cell IN ('actif', 'resilie') END
UNION ALL
SELECT 'raw_customers', line_no, 'household_size', 'out_of_range' FROM raw_customers
WHERE household_size NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'raw_weather', line_no, 'temp_min', 'out_of_range' FROM raw_weather WHERE temp_min > temp_max
UNION ALL
SELECT 'raw_readings', line_no, 'kwh', 'out_of_range' FROM {{parsed_readings}} WHERE number < 0
