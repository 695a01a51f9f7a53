WITH latest AS (
    SELECT meter_id, read_on, arg_max(round(exact_kwh, 2), line_no)::DECIMAL(8, 2) AS new_kwh
    FROM {{parsed_readings}}
    WHERE read_on IS NOT NULL AND round(exact_kwh, 2) < 1000000
    GROUP BY ALL
)
SELECT meter_id, read_on, CASE WHEN old.meter_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
       old.kwh AS old_kwh, new_kwh,
       CASE WHEN old.meter_id IS NULL THEN meters.zone_name ELSE old.zone_name END AS zone_name
FROM latest JOIN meters USING (meter_id) LEFT JOIN readings AS old USING (meter_id, read_on)
WHERE old.kwh IS DISTINCT FROM new_kwh
