SELECT nullif(incident_id, '') AS incident_id, date_trunc('second', started_at) AS started_at, duration_min,
       nullif(zone_name, '') AS zone_name, nullif(incident_type, '') AS incident_type, meters_hit,
       nullif(cause, '') AS cause
FROM incidents
