-- needs: fold_trials, bayes_predictions
SELECT trial AS fold, train_bugs, count(*) AS n, count(*) FILTER (prediction = label) AS correct,
       correct / n AS accuracy
FROM bayes_predictions
GROUP BY trial, train_bugs
