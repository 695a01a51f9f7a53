SELECT meters.zone_name, read_on, count(*) AS n_expected, count(kwh) AS n_reported,
       count(kwh) / count(*) AS completeness
FROM meters
JOIN (SELECT DISTINCT read_on FROM readings) ON coalesce(installed_on, read_on) <= read_on
LEFT JOIN readings USING (meter_id, read_on)
WHERE contract_status = 'actif'
GROUP BY ALL
