WITH former AS (
    SELECT customer_id FROM customers JOIN meters USING (customer_id)
    GROUP BY ALL HAVING bool_and(contract_status = 'resilie')
), removed AS (
    SELECT meter_id FROM meters WHERE meter_type = 'ancien' OR customer_id IN (FROM former)
)
SELECT 'customers' AS table_name, customer_id AS entity_id, count(*) AS n_rows
FROM customers ANTI JOIN former USING (customer_id) GROUP BY ALL
UNION ALL
SELECT 'meters', meter_id, count(*) FROM meters ANTI JOIN removed USING (meter_id) GROUP BY ALL
UNION ALL
SELECT 'readings', meter_id, count(*) FROM readings ANTI JOIN removed USING (meter_id) GROUP BY ALL
