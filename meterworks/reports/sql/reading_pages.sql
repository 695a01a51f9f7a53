SELECT 1 AS request_no, row_number() OVER (ORDER BY meter_id, read_on) AS row_no, * FROM readings
WHERE zone_name = 'Val-Nord' AND read_on BETWEEN '2025-01-01' AND '2025-01-31' QUALIFY row_no <= 100
UNION ALL
SELECT 2, row_number() OVER (ORDER BY meter_id, read_on) AS row_no, * FROM readings
WHERE zone_name = 'Centre-Ville' QUALIFY row_no BETWEEN 501 AND 1500
UNION ALL
SELECT 3, row_number() OVER (ORDER BY meter_id, read_on) AS row_no, * FROM readings
WHERE read_on >= '2025-12-25' QUALIFY row_no BETWEEN 21 AND 120
