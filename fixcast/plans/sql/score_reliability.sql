-- needs: baseline_scores
SELECT model, least(floor(score * 10), 9)::INT AS band, count(*) AS n, avg(score) AS mean_score,
       avg(label) AS fixed_share, avg((score - label) ^ 2) AS squared_error
FROM baseline_scores
WHERE split = 'test'
GROUP BY model, band
