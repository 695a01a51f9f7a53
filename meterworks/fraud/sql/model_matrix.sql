WITH features AS (
    SELECT * REPLACE (n_zero::DOUBLE AS n_zero),
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS class_weight
    FROM {{fraud_features}}
), filled AS (
    SELECT meter_id, is_fraud, class_weight, name, coalesce(given, median(given) OVER (PARTITION BY name), 0) AS x
    FROM features UNPIVOT INCLUDE NULLS (given FOR name IN (drop_ratio, peer_ratio, kwh_per_kva, cv, n_zero))
), scaled AS (
    SELECT *, if(min(x) OVER w < max(x) OVER w, (x - avg(x) OVER w) / nullif(stddev_pop(x) OVER w, 0), 0) AS z
    FROM filled WINDOW w AS (PARTITION BY name)
)
SELECT meter_id, is_fraud, class_weight, max(z) FILTER (name = 'drop_ratio') AS z_drop_ratio,
       max(z) FILTER (name = 'peer_ratio') AS z_peer_ratio, max(z) FILTER (name = 'kwh_per_kva') AS z_kwh_per_kva,
       max(z) FILTER (name = 'cv') AS z_cv, max(z) FILTER (name = 'n_zero') AS z_n_zero
FROM scaled
GROUP BY ALL
