WITH test AS (SELECT * FROM {{forecast_features}} WHERE read_on >= '2025-07-01')
SELECT 'yesterday' AS model_name, count(*) AS n_days, count(*) FILTER (mwh = 0) AS n_zero_days,
       avg(abs(lag1 - mwh)) AS mae, sqrt(avg((lag1 - mwh) ** 2)) AS rmse,
       100 * avg(abs(lag1 / nullif(mwh, 0) - 1)) AS mape_pct
FROM test
UNION ALL
SELECT 'last_week', count(*), count(*) FILTER (mwh = 0), avg(abs(lag7 - mwh)), sqrt(avg((lag7 - mwh) ** 2)),
       100 * avg(abs(lag7 / nullif(mwh, 0) - 1))
FROM test
