-- needs: closed_bugs, bug_activity_counts, creation_snapshot, pair_collaborations
SELECT c.bug_id, c.outcome, c.opening, c.closing, c.reporter_id, c.assignee_id,
       a.assignments, a.cc, s.product, s.os, p.component, p.social,
       avg((c.outcome = 'FIXED')::INT) OVER (PARTITION BY c.assignee_id) AS success_assignee,
       avg((c.outcome = 'FIXED')::INT) OVER (PARTITION BY c.reporter_id) AS success_reporter
FROM closed_bugs c
JOIN bug_activity_counts a USING (bug_id)
JOIN creation_snapshot s USING (bug_id)
JOIN pair_collaborations p USING (bug_id)
