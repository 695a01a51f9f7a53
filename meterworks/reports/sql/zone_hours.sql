SELECT zone_name, hour_start, sum(kwh) AS load_kwh, count(*) AS n_meters FROM {{meter_hours}} GROUP BY ALL
