-- needs: baseline_scores, bugs_with_rates
SELECT model, product,
       count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND label = 1) AS fn, count(*) FILTER (prediction = 0 AND label = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM baseline_scores
JOIN bugs_with_rates USING (bug_id)
WHERE split = 'test'
GROUP BY model, product
