WITH counted AS (
    SELECT 'customers' AS table_name, count(*) AS n_rows,
           ['customer_id', 'segment', 'town', 'postal_code', 'joined_on', 'household_size', 'area_m2'] AS names,
           [count(customer_id), count(segment), count(town), count(postal_code), count(joined_on),
            count(household_size), count(area_m2)] AS filled
    FROM customers
    UNION ALL
    SELECT 'meters', count(*),
           ['meter_id', 'customer_id', 'zone_name', 'usage_type', 'kva', 'heating_type', 'meter_type',
            'installed_on', 'contract_status'],
           [count(meter_id), count(customer_id), count(zone_name), count(usage_type), count(kva),
            count(heating_type), count(meter_type), count(installed_on), count(contract_status)]
    FROM meters
    UNION ALL
    SELECT 'weather', count(*),
           ['observed_on', 'zone_name', 'temp_mean', 'temp_min', 'temp_max', 'hdd'],
           [count(observed_on), count(zone_name), count(temp_mean), count(temp_min), count(temp_max), count(hdd)]
    FROM weather
    UNION ALL
    SELECT 'readings', count(*),
           ['meter_id', 'read_on', 'kwh', 'zone_name'],
           [count(meter_id), count(read_on), count(kwh), count(zone_name)]
    FROM readings
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no, n_rows,
       unnest(filled) AS n_filled
FROM counted
