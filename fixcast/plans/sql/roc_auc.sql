-- needs: roc_points
SELECT model, max(true_positives) AS positives, max(false_positives) AS negatives, sum(strip) AS auc
FROM (
    SELECT *, (fpr - lag(fpr) OVER curve) * (tpr + lag(tpr) OVER curve) / 2 AS strip
    FROM roc_points
    WINDOW curve AS (PARTITION BY model ORDER BY point)
)
GROUP BY model
