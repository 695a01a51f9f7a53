-- One load of a delivery that came as CSV, where empty text arrives as null.
WITH raw_customers AS (
    SELECT line_no, nullif(COLUMNS(['customer_id', 'segment', 'town', 'postal_code']), '') AS '\0',
           joined_on, household_size, area_m2
    FROM main.raw_customers
), raw_meters AS (
    SELECT line_no, kva, installed_on, nullif(COLUMNS(* EXCLUDE (line_no, kva, installed_on)), '') AS '\0'
    FROM main.raw_meters
), raw_weather AS (
    SELECT * REPLACE (nullif(zone_name, '') AS zone_name) FROM main.raw_weather
), raw_readings AS (
    SELECT * REPLACE (nullif(meter_id, '') AS meter_id, nullif(zone_name, '') AS zone_name) FROM main.raw_readings
)
SELECT * EXCLUDE (run_no) FROM {{load_counts}} WHERE run_no = 1
