-- Gaussian naive Bayes for each trial in trial_values(trial, bug_id, is_train, label, feature, value).
WITH train AS (SELECT * FROM trial_values WHERE is_train), widest AS (
    SELECT trial, max(variance) AS variance, max(n) AS n
    FROM (
        SELECT trial, if(min(value) = max(value), 0, var_pop(value)) AS variance, count(*) AS n
        FROM train
        GROUP BY trial, feature
        HAVING count(DISTINCT label) = 2
    )
    GROUP BY trial
)
SELECT trial, label, feature, count(*) AS n, count(*) / w.n AS prior, avg(value) AS mean,
       var_pop(value) + 1e-9 * w.variance AS variance, w.n AS train_bugs
FROM train
JOIN widest w USING (trial)
WHERE w.variance > 0
GROUP BY trial, label, feature, w.n, w.variance
