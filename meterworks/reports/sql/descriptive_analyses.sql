WITH used AS {{readings_with_energy}}
SELECT 'seasonality' AS section, strftime(read_on, '%m') AS label, avg(kwh) AS figure FROM used GROUP BY ALL
UNION ALL SELECT 'cold_effect', heating_type, correlation FROM {{heating_correlation}}
UNION ALL SELECT 'usage_median', usage_type, median(kwh::DOUBLE) FROM used GROUP BY ALL
UNION ALL SELECT 'zone_median', zone_name, median(kwh::DOUBLE) FROM used GROUP BY ALL
UNION ALL SELECT 'weekend_median', if(is_weekend, 'weekend', 'weekday'), median(kwh::DOUBLE) FROM used
          WHERE usage_type = 'residentiel' GROUP BY ALL
