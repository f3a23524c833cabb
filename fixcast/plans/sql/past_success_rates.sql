-- needs: closed_bugs
SELECT *
FROM (
    SELECT b.bug_id, count(p.bug_id) AS assignee_bugs, avg((p.outcome = 'FIXED')::INT) AS assignee_rate
    FROM closed_bugs b
    LEFT JOIN closed_bugs p ON p.assignee_id = b.assignee_id AND p.closing < b.opening AND p.bug_id <> b.bug_id
    GROUP BY b.bug_id
)
JOIN (
    SELECT b.bug_id, count(p.bug_id) AS reporter_bugs, avg((p.outcome = 'FIXED')::INT) AS reporter_rate
    FROM closed_bugs b
    LEFT JOIN closed_bugs p ON p.reporter_id = b.reporter_id AND p.closing < b.opening AND p.bug_id <> b.bug_id
    GROUP BY b.bug_id
) USING (bug_id)
