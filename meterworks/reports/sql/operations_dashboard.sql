WITH months AS {{all_months}}
SELECT 'seasonality' AS panel, label, mean_kwh AS figure FROM months
UNION ALL SELECT 'incident_types', incident_type, count(*) FROM incidents WHERE incident_type IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'kpi', 'peak_hour', (
    SELECT hour_no FROM {{load_curve}} WHERE mean_kwh IS NOT NULL
    GROUP BY hour_no ORDER BY sum(mean_kwh) DESC, hour_no LIMIT 1)
UNION ALL SELECT 'kpi', 'winter_uplift_pct', 100 * (
    avg(mean_kwh) FILTER (month_no IN (12, 1, 2)) / nullif(avg(mean_kwh) FILTER (month_no IN (6, 7, 8)), 0) - 1)
    FROM months
UNION ALL SELECT 'kpi', 'electric_correlation', (
    SELECT correlation FROM {{heating_correlation}} WHERE heating_type = 'electrique')
UNION ALL SELECT 'kpi', 'incidents_per_year', count(*) // 2 FROM incidents
