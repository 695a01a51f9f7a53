WITH firsts AS (
    SELECT *, (greatest(17 - coalesce(temp_mean, 17), 0) * 100)::BIGINT AS hundredths
    FROM raw_weather
    QUALIFY line_no = min(line_no) OVER (PARTITION BY observed_on, zone_name)
), rounded AS (
    SELECT observed_on, zone_name, round(temp_mean, 1) AS mean, round(temp_min, 1) AS low, round(temp_max, 1) AS high,
           (hundredths + 4 + hundredths // 10 % 2) // 10 * 0.1 AS degree_days
    FROM firsts
)
SELECT observed_on, zone_name, mean::DECIMAL(4, 1) AS temp_mean, low::DECIMAL(4, 1) AS temp_min,
       high::DECIMAL(4, 1) AS temp_max, degree_days::DECIMAL(4, 1) AS hdd
FROM rounded ANTI JOIN weather USING (observed_on, zone_name)
WHERE observed_on IS NOT NULL AND zone_name IN {{known_zones}}
  AND greatest(abs(mean), abs(low), abs(high), degree_days) < 1000
  AND coalesce(low <= high, true)
