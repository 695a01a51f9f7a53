-- The delivered rows with the number that they spell, and that number as exact_kwh if it is valid.
SELECT *,
       CASE WHEN regexp_full_match(kwh, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(kwh) AS DOUBLE) END AS number,
       CASE WHEN number >= 0 AND number < 1e12 THEN try_cast(trim(kwh) AS DECIMAL(24, 12)) END AS exact_kwh
FROM raw_readings
