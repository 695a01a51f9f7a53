SELECT month_no, printf('%02d', month_no) AS label, avg(kwh) AS mean_kwh, sum(kwh)::DOUBLE / 1000 AS mwh
FROM range(1, 13) AS months (month_no) LEFT JOIN {{readings_with_energy}} USING (month_no)
GROUP BY ALL
