-- needs: bugs_with_rates, upsert_reports, all_logs, append_log_deliveries
WITH new AS (
    WITH logs AS (SELECT * FROM all_logs UNION ALL SELECT * FROM append_log_deliveries),
         bug_reports AS (SELECT * FROM upsert_reports),
         resolution_log AS (SELECT * FROM logs WHERE log_name = 'resolution_log'),
         assigned_to_log AS (SELECT * FROM logs WHERE log_name = 'assigned_to_log'),
         cc_log AS (SELECT * FROM logs WHERE log_name = 'cc_log'),
         product_log AS (SELECT * FROM logs WHERE log_name = 'product_log'),
         op_sys_log AS (SELECT * FROM logs WHERE log_name = 'op_sys_log'),
         component_log AS (SELECT * FROM logs WHERE log_name = 'component_log')
    SELECT * FROM ({bugs_with_rates})
), unchanged AS (
    SELECT * EXCLUDE (success_assignee, success_reporter) FROM new
    INTERSECT
    SELECT * EXCLUDE (success_assignee, success_reporter) FROM bugs_with_rates
)
SELECT *, CASE WHEN bug_id IN (SELECT bug_id FROM unchanged) THEN 'same'
               WHEN bug_id IN (SELECT bug_id FROM bugs_with_rates) THEN 'updated' ELSE 'inserted' END AS change
FROM new
UNION ALL
SELECT *, 'deleted' FROM bugs_with_rates WHERE bug_id NOT IN (SELECT bug_id FROM new)
