WITH first_run (table_name, n_read, n_kept, n_skipped, n_inserted, n_before) AS (
    SELECT 'customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM raw_customers),
           (SELECT count(*) FROM raw_customers SEMI JOIN customers USING (customer_id)),
           (SELECT count(*) FROM {{inserted_customers}}), (SELECT count(*) FROM customers)
    UNION ALL
    SELECT 'meters', (SELECT count(*) FROM raw_meters), (SELECT count(*) FROM raw_meters),
           (SELECT count(*) FROM raw_meters SEMI JOIN meters USING (meter_id)),
           (SELECT count(*) FROM {{inserted_meters}}), (SELECT count(*) FROM meters)
    UNION ALL
    SELECT 'weather', (SELECT count(*) FROM raw_weather),
           (SELECT count(*) FROM (SELECT DISTINCT observed_on, zone_name FROM raw_weather)),
           (SELECT count(*) FROM weather SEMI JOIN raw_weather USING (observed_on, zone_name)),
           (SELECT count(*) FROM {{inserted_weather}}), (SELECT count(*) FROM weather)
    UNION ALL
    SELECT 'readings', (SELECT count(*) FROM raw_readings),
           (SELECT count(*) FROM (SELECT DISTINCT meter_id, read_on FROM raw_readings)),
           (SELECT count(*) FROM readings SEMI JOIN raw_readings USING (meter_id, read_on)),
           (SELECT count(*) FROM {{inserted_readings}}), (SELECT count(*) FROM readings)
)
SELECT unnest([1, 2]) AS run_no, table_name, n_read, n_read - n_kept AS n_repeated,
       unnest([n_skipped, n_skipped + n_inserted]) AS n_skipped, n_kept - n_skipped - n_inserted AS n_rejected,
       unnest([n_inserted, 0]) AS n_inserted, n_before + n_inserted AS n_stored
FROM first_run
