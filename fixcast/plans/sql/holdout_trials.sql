-- needs: scaled_values
-- as: trial_values
SELECT fitted_on AS trial, bug_id, split = 'train' AS is_train, label, feature, value FROM scaled_values
