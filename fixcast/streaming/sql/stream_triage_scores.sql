-- needs: encode_with_stored_codes, person_success_rates, feature_values, naive_bayes_parameters
WITH inputs AS (
    SELECT bug_id, unnest(['product', 'component', 'success_reporter']) AS feature,
           unnest([product_code, component_code, success_rate]) AS value
    FROM encode_with_stored_codes
    JOIN bug_reports USING (bug_id)
    LEFT JOIN person_success_rates ON role = 'reporter' AND person_id = reporter
), scaling AS (
    SELECT feature, avg(value) AS centre, if(min(value) = max(value), 0, 1 / stddev_pop(value)) AS factor
    FROM feature_values
    GROUP BY feature
), weights AS (
    SELECT bug_id, label, count(value)::INT AS known_features,
           ln(prior) - coalesce(sum(ln(variance) + ((value - centre) * factor - mean) ^ 2 / variance), 0) / 2
           AS log_weight
    FROM inputs JOIN scaling USING (feature) JOIN naive_bayes_parameters USING (feature)
    GROUP BY bug_id, label, prior
)
SELECT bug_id, known_features, 1 / (1 + exp(least(sum(if(label = 0, log_weight, -log_weight)), 700))) AS probability
FROM weights
GROUP BY bug_id, known_features
