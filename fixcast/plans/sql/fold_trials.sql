-- needs: scaled_values
-- as: trial_values
SELECT unnest([0, 1, 2, 3]) AS trial, bug_id, bucket <> unnest([0, 1, 2, 3]) AS is_train, label, feature, value
FROM scaled_values
WHERE fitted_on = 'all_rows'
