SELECT *, row_number() OVER w AS rank_no, (sum(is_fraud) OVER w)::BIGINT AS hits,
       sum(is_fraud) OVER w / nullif(sum(is_fraud) OVER (), 0) AS recall
FROM (SELECT meter_id, is_fraud, 0 - coalesce(drop_ratio, 1) AS rule_score FROM {{fraud_features}})
WINDOW w AS (ORDER BY rule_score DESC, meter_id)
