SELECT read_on, mwh, mean_temp, mean_hdd, month(read_on)::INT AS month_no, (isodow(read_on) - 1)::INT AS weekday_no,
       (isodow(read_on) >= 6)::INT AS is_weekend, lag(mwh, 1) OVER w AS lag1, lag(mwh, 7) OVER w AS lag7,
       avg(mwh) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll7
FROM {{daily_demand}}
WINDOW w AS (ORDER BY read_on)
QUALIFY row_number() OVER w > 7 AND mean_temp IS NOT NULL AND mean_hdd IS NOT NULL
