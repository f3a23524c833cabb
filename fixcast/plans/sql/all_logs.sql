-- The nine logs as one table.
SELECT 'resolution_log' AS log_name, * FROM resolution_log
UNION ALL SELECT 'assigned_to_log', * FROM assigned_to_log
UNION ALL SELECT 'cc_log', * FROM cc_log
UNION ALL SELECT 'product_log', * FROM product_log
UNION ALL SELECT 'op_sys_log', * FROM op_sys_log
UNION ALL SELECT 'component_log', * FROM component_log
UNION ALL SELECT 'status_log', * FROM status_log
UNION ALL SELECT 'priority_log', * FROM priority_log
UNION ALL SELECT 'severity_log', * FROM severity_log
