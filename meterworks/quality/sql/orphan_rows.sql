SELECT 'raw_meters' AS table_name, customer_id AS missing_id, count(*) AS n_rows
FROM raw_meters ANTI JOIN customers USING (customer_id) ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT table_name, meter_id, count(*)
FROM (
    SELECT 'raw_readings' AS table_name, meter_id FROM raw_readings
    UNION ALL SELECT 'hourly_readings', meter_id FROM hourly_readings
    UNION ALL SELECT 'fraud_cases', meter_id FROM fraud_cases
) ANTI JOIN meters USING (meter_id) ANTI JOIN raw_meters USING (meter_id)
WHERE meter_id IS NOT NULL
GROUP BY ALL
