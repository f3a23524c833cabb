-- needs: bug_split, holdout_trials, bayes_predictions
SELECT *, correct - max(correct) FILTER (fitted_on = 'train_only') OVER (PARTITION BY split) AS extra_correct
FROM (
    SELECT trial AS fitted_on, split, count(*) AS n, count(*) FILTER (prediction = label) AS correct,
           correct / n AS accuracy
    FROM bayes_predictions
    JOIN bug_split USING (bug_id, label)
    GROUP BY trial, split
)
