SELECT meter_id, read_on, (count(exact_kwh) OVER nearby)::INT AS n_neighbours,
       coalesce(avg(exact_kwh) OVER nearby, avg(exact_kwh) OVER (PARTITION BY meter_id))::DOUBLE AS kwh
FROM {{first_readings}}
WHERE meter_id IS NOT NULL AND read_on IS NOT NULL
WINDOW nearby AS (
    PARTITION BY meter_id ORDER BY read_on RANGE BETWEEN INTERVAL 15 DAYS PRECEDING AND INTERVAL 15 DAYS FOLLOWING
)
QUALIFY exact_kwh IS NULL
