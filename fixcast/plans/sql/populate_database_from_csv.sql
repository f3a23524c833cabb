-- needs: delivered_reports, delivered_changes
WITH bug_reports AS (SELECT * FROM delivered_reports),
     resolution_log AS (SELECT * FROM delivered_changes WHERE log_name = 'resolution_log'),
     assigned_to_log AS (SELECT * FROM delivered_changes WHERE log_name = 'assigned_to_log'),
     cc_log AS (SELECT * FROM delivered_changes WHERE log_name = 'cc_log'),
     product_log AS (SELECT * FROM delivered_changes WHERE log_name = 'product_log'),
     op_sys_log AS (SELECT * FROM delivered_changes WHERE log_name = 'op_sys_log'),
     component_log AS (SELECT * FROM delivered_changes WHERE log_name = 'component_log')
SELECT * FROM ({bugs_with_rates})
