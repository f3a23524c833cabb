-- needs: all_logs
WITH stated AS (
    SELECT bug_id, 'status' AS field, current_status AS report_value FROM bug_reports
    UNION ALL
    SELECT bug_id, 'resolution', current_resolution FROM bug_reports
), latest AS (
    SELECT * FROM all_logs QUALIFY changed_at = max(changed_at) OVER (PARTITION BY log_name, bug_id)
)
SELECT s.bug_id, s.field, if(count(l.bug_id) = 0, 'no_history', 'differs') AS kind, s.report_value,
       max(l.what) AS logged_value, max(l.changed_at) AS logged_at
FROM stated s
LEFT JOIN latest l ON l.bug_id = s.bug_id AND l.log_name = s.field || '_log'
GROUP BY s.bug_id, s.field, s.report_value
HAVING count(l.bug_id) FILTER (l.what IS NOT DISTINCT FROM s.report_value) = 0
