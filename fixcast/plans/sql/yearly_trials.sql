-- needs: closed_bugs, past_success_rates, past_collaborations
-- as: trial_values
WITH bugs AS (
    SELECT *, year(make_timestamp(opening * 1000000))::INT AS opening_year
    FROM closed_bugs JOIN past_success_rates USING (bug_id) JOIN past_collaborations USING (bug_id)
)
SELECT y.trial, bug_id, opening_year <> y.trial AS is_train, (outcome = 'FIXED')::INT AS label,
       unnest(['assignee_rate', 'reporter_rate', 'past_social']) AS feature,
       unnest([coalesce(assignee_rate, 0.5), coalesce(reporter_rate, 0.5), past_social::DOUBLE]) AS value
FROM bugs
JOIN (SELECT DISTINCT opening_year AS trial FROM bugs) y
  ON opening_year = y.trial OR closing < epoch(make_date(y.trial, 1, 1))
