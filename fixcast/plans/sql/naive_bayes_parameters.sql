-- needs: holdout_trials, bayes_parameters
SELECT label, feature, n, prior, mean, variance FROM bayes_parameters WHERE trial = 'all_rows'
