WITH figures AS (
    SELECT 'monthly_count' AS panel, strftime(filed_on, '%Y-%m') AS label, count(*)::DOUBLE AS figure
    FROM complaints GROUP BY ALL
    UNION ALL SELECT 'monthly_rating', strftime(filed_on, '%Y-%m'), avg(rating) FROM complaints GROUP BY ALL
    UNION ALL SELECT 'channels', channel, count(*) FROM complaints GROUP BY ALL
    UNION ALL SELECT 'ratings', rating::VARCHAR, count(*) FROM complaints GROUP BY ALL
    UNION ALL (
        SELECT 'top_channel', channel, count(*) FROM complaints WHERE channel IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, channel LIMIT 1)
    UNION ALL SELECT 'kpi', 'complaints', count(*) FROM complaints
    UNION ALL SELECT 'kpi', 'mean_rating', avg(rating) FROM complaints
    UNION ALL SELECT 'kpi', 'dissatisfied_pct', avg(if(rating <= 2, 100, 0)) FROM complaints
)
SELECT * FROM figures WHERE label IS NOT NULL
