-- needs: bug_split, holdout_trials, bayes_predictions
SELECT bug_id, split, label, probability, prediction
FROM bayes_predictions
JOIN bug_split USING (bug_id, label)
WHERE trial = 'all_rows'
