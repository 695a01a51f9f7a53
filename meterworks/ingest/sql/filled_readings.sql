-- Energy is counted in whole units of 1e-18 kWh, so that half cents round the right way.
WITH measured AS (
    SELECT *, (exact_kwh * 1000000000000)::HUGEINT * 1000000 AS valid FROM {{first_readings}}
), by_meter AS (
    SELECT *, coalesce(valid, if(meter_id IS NULL, NULL, sum(valid) OVER w // count(valid) OVER w)) AS step1
    FROM measured WINDOW w AS (PARTITION BY meter_id)
), by_zone AS (
    SELECT *, coalesce(step1, if(zone_name IS NULL, NULL, sum(step1) OVER w // count(step1) OVER w)) AS step2
    FROM by_meter WINDOW w AS (PARTITION BY zone_name)
), by_all AS (
    SELECT *, coalesce(step2, sum(step2) OVER () // count(step2) OVER ()) AS step3 FROM by_zone
)
SELECT line_no, meter_id, read_on, zone_name, coalesce(step3, 0) / 1e18 AS kwh,
       ((coalesce(step3, 0) + 5000000000000100) // 10000000000000000)::BIGINT * 0.01 AS rounded_kwh,
       CASE WHEN valid IS NOT NULL THEN 'measured' WHEN step1 IS NOT NULL THEN 'meter'
            WHEN step2 IS NOT NULL THEN 'zone' WHEN step3 IS NOT NULL THEN 'overall' ELSE 'zero' END AS origin
FROM by_all
