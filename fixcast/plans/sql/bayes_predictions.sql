-- needs: bayes_parameters
-- Each trial's model applied to the rows of that trial on which it was not trained.
WITH weights AS (
    SELECT v.trial, v.bug_id, v.label, p.train_bugs, p.label AS guess,
           ln(p.prior) - sum(ln(2 * pi() * p.variance) + (v.value - p.mean) ^ 2 / p.variance) / 2 AS log_weight
    FROM trial_values v
    JOIN bayes_parameters p USING (trial, feature)
    WHERE NOT v.is_train
    GROUP BY v.trial, v.bug_id, v.label, p.train_bugs, p.label, p.prior
)
SELECT trial, bug_id, label, train_bugs, sum(if(guess = 1, log_weight, -log_weight)) AS log_odds,
       1 / (1 + exp(least(-log_odds, 700))) AS probability, (log_odds > 0)::INT AS prediction
FROM weights
GROUP BY trial, bug_id, label, train_bugs
