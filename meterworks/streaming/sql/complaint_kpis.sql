SELECT date_trunc('month', filed_on)::DATE AS month_start, channel, count(*) AS n_complaints,
       avg(rating) AS mean_rating, avg(if(rating <= 2, 100, 0)) AS dissatisfied_pct
FROM complaints
WHERE filed_on IS NOT NULL
GROUP BY ALL
