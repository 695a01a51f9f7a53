-- Each check names a column, and is null if its value is missing and false if it is invalid.
WITH checked (table_name, key_text, key_on, checks) AS (
    SELECT 'customers', customer_id, NULL::DATE, MAP {
        'segment': segment IN ('particulier', 'petit_pro', 'entreprise', 'collectivite'),
        'joined_on': joined_on = joined_on,
        'household_size': coalesce(household_size, 1) BETWEEN 1 AND 5,
        'area_m2': area_m2 = area_m2}
    FROM customers
    UNION ALL
    SELECT 'meters', meter_id, NULL, MAP {
        'zone_name': zone_name IN {{known_zones}},
        'usage_type': usage_type IN ('residentiel', 'professionnel', 'industriel'),
        'kva': kva IN (6, 9, 12, 36, 120, 250),
        'heating_type': heating_type = heating_type,
        'installed_on': installed_on = installed_on}
    FROM meters
    UNION ALL
    SELECT 'weather', zone_name, observed_on, MAP {
        'zone_name': zone_name IN {{known_zones}},
        'temp_mean': temp_mean = temp_mean, 'temp_min': temp_min = temp_min, 'temp_max': temp_max = temp_max,
        'hdd': hdd = hdd}
    FROM weather
    UNION ALL
    SELECT 'readings', meter_id, read_on, MAP {'kwh': kwh >= 0, 'zone_name': zone_name IN {{known_zones}}}
    FROM readings
)
SELECT table_name, key_text, key_on, column_name, if(holds IS NULL, 'missing', 'invalid') AS problem
FROM (SELECT *, unnest(map_keys(checks)) AS column_name, unnest(map_values(checks)) AS holds FROM checked)
WHERE holds IS NOT TRUE
