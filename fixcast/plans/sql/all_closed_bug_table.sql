-- needs: closed_bugs, bug_activity_counts, creation_snapshot, latest_component, pair_collaborations
SELECT c.*, a.assignments, a.cc, s.product, s.os, l.component, p.social,
       avg((c.outcome = 'FIXED')::INT) OVER (PARTITION BY c.assignee_id) AS success_assignee,
       avg((c.outcome = 'FIXED')::INT) OVER (PARTITION BY c.reporter_id) AS success_reporter
FROM closed_bugs c
JOIN bug_activity_counts a ON a.bug_id = c.bug_id
JOIN creation_snapshot s ON s.bug_id = c.bug_id
JOIN latest_component l ON l.bug_id = c.bug_id AND l.component IS NOT NULL
JOIN pair_collaborations p ON p.assignee_id = c.assignee_id AND p.reporter_id = c.reporter_id
