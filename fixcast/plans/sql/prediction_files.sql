-- needs: baseline_scores, accuracy_report
SELECT replace(model, ' ', '') || 'Predictions.out' AS file_name, bug_id, prediction, accuracy_text
FROM baseline_scores
JOIN accuracy_report USING (model, split)
WHERE split = 'test'
