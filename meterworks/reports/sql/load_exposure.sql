WITH spans AS (
    SELECT DISTINCT incident_id, zone_name, started_at, duration_min, started_at + to_minutes(duration_min) AS ended_at
    FROM incidents
    WHERE incident_id IS NOT NULL AND zone_name IS NOT NULL AND started_at IS NOT NULL AND duration_min > 0
), hours AS (
    SELECT *, hour_start + INTERVAL 1 HOUR AS hour_end FROM {{zone_hours}}
)
SELECT incident_id, spans.zone_name, started_at, duration_min, count(load_kwh) AS n_hours,
       coalesce(sum(load_kwh * epoch(least(ended_at, hour_end) - greatest(started_at, hour_start)) / 3600), 0)
           AS exposed_kwh
FROM spans LEFT JOIN hours ON hours.zone_name = spans.zone_name AND hour_start < ended_at AND hour_end > started_at
GROUP BY ALL
