SELECT 'customers' AS table_name, row_number() OVER (ORDER BY customer_id) AS row_no, customer_id AS key_text,
       NULL::DATE AS key_on
FROM customers QUALIFY row_no BETWEEN 11 AND 1010
UNION ALL
SELECT 'meters', row_number() OVER (ORDER BY meter_id) AS row_no, meter_id, NULL
FROM meters QUALIFY row_no BETWEEN 11 AND 1010
UNION ALL
SELECT 'weather', row_number() OVER (ORDER BY observed_on, zone_name) AS row_no, zone_name, observed_on
FROM weather QUALIFY row_no BETWEEN 11 AND 1010
UNION ALL
SELECT 'readings', row_number() OVER (ORDER BY meter_id, read_on) AS row_no, meter_id, read_on
FROM readings QUALIFY row_no BETWEEN 11 AND 1010
