WITH used AS {{readings_with_energy}}
SELECT 'usage_gwh' AS panel, usage_type AS label, sum(kwh)::DOUBLE / 2e6 AS figure FROM used GROUP BY ALL
UNION ALL SELECT 'zone_gwh', zone_name, sum(kwh)::DOUBLE / 2e6 FROM used GROUP BY ALL
UNION ALL SELECT 'monthly_mwh', label, mwh FROM {{all_months}}
UNION ALL SELECT 'fraud_types', fraud_type, count(*) FROM fraud_cases WHERE fraud_type IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'kpi', 'annual_gwh', coalesce(sum(kwh), 0)::DOUBLE / 2e6 FROM used
UNION ALL SELECT 'kpi', 'industrial_pct',
    100 * sum(if(usage_type = 'industriel', kwh, 0))::DOUBLE / nullif(sum(kwh), 0)::DOUBLE FROM used
UNION ALL SELECT 'kpi', 'fraud_cases', count(*) FROM fraud_cases
