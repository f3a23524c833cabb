-- needs: delivered_reports
SELECT * EXCLUDE (exported_at),
       if(bug_id IN (SELECT bug_id FROM bug_reports), 'updated', 'inserted') AS origin, exported_at
FROM delivered_reports
UNION ALL
SELECT *, 'kept', NULL FROM bug_reports WHERE bug_id NOT IN (SELECT bug_id FROM delivered_reports)
