-- needs: feature_values, bug_split, bugs_with_rates
-- Every feature standardised in two ways: with rates and scaling from all rows, or from training rows only.
WITH honest AS (
    SELECT bug_id, avg(label) FILTER (split = 'train') OVER () AS overall,
           avg(label) FILTER (split = 'train') OVER (PARTITION BY assignee_id) AS assignee,
           avg(label) FILTER (split = 'train') OVER (PARTITION BY reporter_id) AS reporter
    FROM bugs_with_rates JOIN bug_split USING (bug_id)
), variants AS (
    SELECT 'all_rows' AS fitted_on, bug_id, feature, value FROM feature_values
    UNION ALL
    SELECT 'train_only', bug_id, feature,
           CASE feature WHEN 'success_assignee' THEN coalesce(assignee, overall)
                        WHEN 'success_reporter' THEN coalesce(reporter, overall) ELSE value END
    FROM feature_values JOIN honest USING (bug_id)
    WHERE overall IS NOT NULL
), fitted AS (
    SELECT *, if(fitted_on = 'all_rows' OR split = 'train', value, NULL) AS seen
    FROM variants JOIN bug_split USING (bug_id)
    WHERE feature <> 'label'
)
SELECT fitted_on, bug_id, bucket, split, label, feature,
       if(min(seen) OVER f = max(seen) OVER f, 0, (value - avg(seen) OVER f) / stddev_pop(seen) OVER f) AS value
FROM fitted
WINDOW f AS (PARTITION BY fitted_on, feature)
