WITH keyed (table_name, key_text, key_on, has_null, line_no, version) AS (
    SELECT 'raw_customers', customer_id, NULL::DATE, customer_id IS NULL, line_no,
           dense_rank() OVER (ORDER BY segment, town, postal_code, joined_on, household_size, area_m2)
    FROM raw_customers
    UNION ALL
    SELECT 'raw_meters', meter_id, NULL, meter_id IS NULL, line_no,
           dense_rank() OVER (
               ORDER BY customer_id, zone_name, usage_type, kva, heating_type, meter_type, installed_on,
                        contract_status)
    FROM raw_meters
    UNION ALL
    SELECT 'raw_weather', zone_name, observed_on, zone_name IS NULL OR observed_on IS NULL, line_no,
           dense_rank() OVER (ORDER BY temp_mean, temp_min, temp_max)
    FROM raw_weather
    UNION ALL
    SELECT 'raw_readings', meter_id, read_on, meter_id IS NULL OR read_on IS NULL, line_no,
           dense_rank() OVER (ORDER BY kwh, zone_name)
    FROM raw_readings
)
SELECT table_name, key_text, key_on, if(bool_or(has_null), 'null_key', 'repeated') AS problem, count(*) AS n_rows,
       count(DISTINCT version) AS n_versions, min(line_no) AS first_line_no
FROM keyed
GROUP BY table_name, key_text, key_on
HAVING bool_or(has_null) OR count(*) > 1
