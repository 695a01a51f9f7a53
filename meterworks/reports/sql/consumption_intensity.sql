WITH holders AS (
    SELECT customer_id, count(*) AS n_meters, sum(mean_kwh) AS daily_kwh
    FROM (SELECT meter_id, avg(kwh) AS mean_kwh FROM readings WHERE kwh IS NOT NULL GROUP BY ALL)
    JOIN meters USING (meter_id)
    GROUP BY ALL
), intensity AS (
    SELECT customer_id, segment, n_meters, daily_kwh, if(area_m2 > 0, daily_kwh / area_m2, NULL) AS kwh_per_m2,
           if(household_size > 0, daily_kwh / household_size, NULL) AS kwh_per_person
    FROM holders JOIN customers USING (customer_id)
)
SELECT *, kwh_per_m2 / nullif(median(kwh_per_m2) OVER (PARTITION BY segment), 0) AS segment_ratio FROM intensity
