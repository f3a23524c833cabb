-- needs: load_typed_records
SELECT replace(source_table, 'bug_status', 'status') || '_log' AS log_name, bug_id, what, changed_at, who
FROM load_typed_records
WHERE source_table IN ('resolution', 'assigned_to', 'cc', 'product', 'op_sys', 'component', 'bug_status',
                       'priority', 'severity')
