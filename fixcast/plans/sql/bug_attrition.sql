-- needs: closed_bugs, bug_activity_counts, creation_snapshot, latest_component, pair_collaborations
WITH fates AS (
    SELECT bug_id, current_resolution, CASE
        WHEN current_status IS NULL OR current_status NOT IN ('RESOLVED', 'CLOSED', 'VERIFIED') THEN 1
        WHEN current_resolution IS NULL OR current_resolution = 'DUPLICATE' THEN 2
        WHEN bug_id NOT IN (SELECT bug_id FROM closed_bugs) THEN 3
        WHEN bug_id NOT IN (SELECT bug_id FROM bug_activity_counts) THEN 4
        WHEN bug_id NOT IN (SELECT bug_id FROM creation_snapshot) THEN 5
        WHEN bug_id NOT IN (SELECT bug_id FROM latest_component WHERE component IS NOT NULL) THEN 6
        WHEN bug_id NOT IN (SELECT bug_id FROM pair_collaborations) THEN 7
        ELSE 8 END AS step
    FROM bug_reports
)
SELECT step, fate, count(bug_id) AS bugs, count(*) FILTER (current_resolution = 'FIXED') AS fixed_bugs,
       fixed_bugs / nullif(bugs, 0) AS fixed_share
FROM (VALUES (1, 'open'), (2, 'duplicate'), (3, 'incomplete'), (4, 'no_activity'), (5, 'no_snapshot'),
             (6, 'no_component'), (7, 'same_pair'), (8, 'kept')) steps(step, fate)
LEFT JOIN fates USING (step)
GROUP BY step, fate
