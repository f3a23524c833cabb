-- Assignment and watcher counts of every bug that occurs in both logs.
SELECT bug_id, assignments, cc
FROM (SELECT bug_id, count(*) AS assignments FROM assigned_to_log GROUP BY bug_id)
JOIN (SELECT bug_id, count(what) - 1 AS cc FROM cc_log GROUP BY bug_id) USING (bug_id)
