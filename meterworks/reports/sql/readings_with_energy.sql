SELECT * FROM {{analytic_table}} WHERE kwh IS NOT NULL
