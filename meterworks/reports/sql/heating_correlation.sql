SELECT heating_type, count(*) AS n_days, nullif(corr(kwh, hdd), 'NaN'::DOUBLE) AS correlation
FROM (
    SELECT heating_type, read_on, sum(kwh)::DOUBLE AS kwh, avg(hdd) AS hdd FROM {{readings_with_energy}}
    WHERE heating_type IN ('electrique', 'gaz', 'reseau_chaleur', 'autre')
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 10
