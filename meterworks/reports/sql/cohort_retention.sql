SELECT * EXCLUDE (n_holders, total_kwh), n_holders - n_active AS n_lost, n_active / nullif(n_holders, 0) AS retention,
       total_kwh
FROM (
    SELECT year(joined_on)::INT AS cohort_year, segment, count(DISTINCT customer_id) AS n_customers,
           count(DISTINCT customer_id) FILTER (contract_status = 'actif') AS n_active,
           count(DISTINCT customer_id) FILTER (meter_id IS NOT NULL) AS n_holders,
           coalesce(sum(kwh), 0)::DECIMAL(18, 2) AS total_kwh
    FROM customers LEFT JOIN meters USING (customer_id) LEFT JOIN readings USING (meter_id)
    GROUP BY ALL
)
