-- needs: baseline_scores
WITH curve AS (
    SELECT DISTINCT model, dense_rank() OVER down AS point, score AS threshold,
           (sum(label) OVER down)::BIGINT AS true_positives, (sum(1 - label) OVER down)::BIGINT AS false_positives
    FROM baseline_scores
    WHERE split = 'test'
    WINDOW down AS (PARTITION BY model ORDER BY score DESC)
)
SELECT *, true_positives / nullif(max(true_positives) OVER (PARTITION BY model), 0) AS tpr,
       false_positives / nullif(max(false_positives) OVER (PARTITION BY model), 0) AS fpr
FROM (SELECT * FROM curve UNION SELECT model, 0, NULL, 0, 0 FROM curve)
