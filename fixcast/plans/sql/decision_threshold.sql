-- needs: baseline_scores
SELECT model, threshold,
       avg(((score >= threshold)::INT = label)::INT) FILTER (split = 'cv') AS cv_accuracy,
       avg(((score >= threshold)::INT = label)::INT) FILTER (split = 'test') AS test_accuracy
FROM baseline_scores
JOIN (SELECT DISTINCT model, score AS threshold FROM baseline_scores WHERE split = 'cv') USING (model)
GROUP BY model, threshold
QUALIFY row_number() OVER (PARTITION BY model ORDER BY cv_accuracy DESC, threshold DESC) = 1
