-- needs: resolved_reports
SELECT *
FROM resolved_reports
WHERE opening IS NOT NULL AND reporter_id IS NOT NULL AND assignee_id IS NOT NULL
