WITH outages AS (
    SELECT zone_name, date_trunc('month', started_at)::DATE AS month_start, count(*) AS n_incidents,
           sum(duration_min::BIGINT * meters_hit) AS meter_minutes
    FROM (SELECT DISTINCT * FROM incidents WHERE started_at IS NOT NULL)
    GROUP BY ALL
), feedback AS (
    SELECT zone_name, date_trunc('month', filed_on)::DATE AS month_start, count(*) AS n_complaints,
           avg(rating) AS mean_rating
    FROM (SELECT DISTINCT * FROM complaints WHERE filed_on IS NOT NULL)
    JOIN (SELECT DISTINCT customer_id, zone_name FROM meters) USING (customer_id)
    GROUP BY ALL
)
SELECT zone_name, month_start, coalesce(n_incidents, 0) AS n_incidents, coalesce(n_complaints, 0) AS n_complaints,
       coalesce(meter_minutes, 0) / n_meters AS minutes_per_meter, mean_rating
FROM (SELECT * FROM outages FULL JOIN feedback USING (zone_name, month_start))
JOIN (SELECT zone_name, count(*) AS n_meters FROM meters GROUP BY ALL) USING (zone_name)
