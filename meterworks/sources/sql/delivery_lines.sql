WITH lines AS (
    SELECT row_number() OVER (ORDER BY line_no) AS row_no, nullif(meter_id, '') AS meter_id, read_on,
           nullif(kwh, '') AS kwh, nullif(zone_name, '') AS zone_name
    FROM raw_readings
)
SELECT *, row_no = min(row_no) OVER (PARTITION BY meter_id, read_on) AS is_first FROM lines
