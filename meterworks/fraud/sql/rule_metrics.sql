-- Every metric is a mean over the frauds.
WITH placed AS (
    SELECT *, avg(is_fraud) OVER (ORDER BY rule_score DESC) AS precision_here,
           (sum(1 - is_fraud) OVER (ORDER BY rule_score) - sum(1 - is_fraud) OVER (PARTITION BY rule_score) / 2)
               / nullif(sum(1 - is_fraud) OVER (), 0) AS normals_beaten
    FROM {{rule_ranking}}
)
SELECT unnest(['roc_auc', 'average_precision', 'recall_at_24', 'recall_at_50', 'recall_at_70', 'recall_at_100'])
           AS metric,
       unnest([avg(normals_beaten), avg(precision_here), avg((rank_no <= 24)::INT), avg((rank_no <= 50)::INT),
               avg((rank_no <= 70)::INT), avg((rank_no <= 100)::INT)]) AS figure
FROM placed
WHERE is_fraud = 1
