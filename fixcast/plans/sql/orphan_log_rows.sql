-- needs: all_logs
SELECT log_name, bug_id, count(*) AS row_count, min(changed_at) AS first_at, max(changed_at) AS last_at
FROM all_logs
WHERE bug_id NOT IN (SELECT bug_id FROM bug_reports)
GROUP BY log_name, bug_id
