WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY read_on) <= 90 AS is_early,
           row_number() OVER (PARTITION BY meter_id ORDER BY read_on DESC) <= 90 AS is_late
    FROM readings
)
SELECT meter_id, max(read_on) AS last_on, count(kwh) AS n_days, count(*) FILTER (kwh = 0) AS n_zero,
       avg(kwh) AS mean_kwh, stddev_samp(kwh) AS std_kwh,
       avg(kwh) FILTER (is_late) / nullif(avg(kwh) FILTER (is_early), 0) AS drop_ratio
FROM placed
GROUP BY meter_id
