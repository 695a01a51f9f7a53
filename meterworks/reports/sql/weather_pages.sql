SELECT 1 AS request_no, row_number() OVER (ORDER BY observed_on, zone_name) AS row_no, * FROM weather
WHERE zone_name = 'Rives-Sud' AND observed_on BETWEEN '2025-01-01' AND '2025-01-31' QUALIFY row_no <= 100
UNION ALL
SELECT 2, row_number() OVER (ORDER BY observed_on, zone_name) AS row_no, * FROM weather
WHERE zone_name = 'Centre-Ville' QUALIFY row_no BETWEEN 501 AND 1500
UNION ALL
SELECT 3, row_number() OVER (ORDER BY observed_on, zone_name) AS row_no, * FROM weather
WHERE observed_on <= '2024-09-30' QUALIFY row_no BETWEEN 2001 AND 2200
