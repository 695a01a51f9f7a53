-- Any way of dealing out each class in turn gives the folds the same sizes.
WITH folds AS (
    SELECT fold_no, count(*) AS n_meters, sum(is_fraud)::BIGINT AS n_frauds
    FROM (
        SELECT is_fraud, ((row_number() OVER (PARTITION BY is_fraud) - 1) % 5)::INT AS fold_no
        FROM {{fraud_features}}
    )
    GROUP BY ALL
), predicted AS (
    SELECT *, (sum(n_frauds) OVER () - n_frauds > sum(n_meters - n_frauds) OVER () - (n_meters - n_frauds))::INT
                  AS predicted_label
    FROM folds
)
SELECT *, if(predicted_label = 1, n_frauds, n_meters - n_frauds) / n_meters AS accuracy,
       predicted_label * n_frauds / nullif(n_frauds, 0) AS recall
FROM predicted
