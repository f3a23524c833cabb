-- needs: closed_bugs, log_activity
SELECT bug_id, assignments, cc
FROM closed_bugs
JOIN log_activity USING (bug_id)
