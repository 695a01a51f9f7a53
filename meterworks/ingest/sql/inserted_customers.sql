SELECT * EXCLUDE (line_no)
FROM (SELECT * FROM raw_customers QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)
ANTI JOIN customers USING (customer_id)
WHERE length(customer_id) <= 10 AND length(postal_code) <= 10 AND length(town) <= 50
  AND segment IN ('particulier', 'petit_pro', 'entreprise', 'collectivite')
  AND coalesce(household_size, 1) BETWEEN 1 AND 5
