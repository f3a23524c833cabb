-- needs: closed_bugs
SELECT b.bug_id, b.assignee_id, b.reporter_id, count(p.bug_id) AS past_social,
       count(*) FILTER (p.outcome = 'FIXED') AS past_fixed, max(p.closing) AS last_closing
FROM closed_bugs b
LEFT JOIN closed_bugs p
  ON p.assignee_id = b.assignee_id AND p.reporter_id = b.reporter_id
 AND p.closing < b.opening AND p.bug_id <> b.bug_id
GROUP BY b.bug_id, b.assignee_id, b.reporter_id
