SELECT meter_id, read_on + 1 AS gap_start, next_on - 1 AS gap_end, (next_on - read_on - 1)::INT AS n_days
FROM (SELECT *, lead(read_on) OVER (PARTITION BY meter_id ORDER BY read_on) AS next_on FROM readings)
WHERE next_on > read_on + 1
