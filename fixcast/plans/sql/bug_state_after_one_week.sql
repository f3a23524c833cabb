-- needs: all_logs
WITH seen AS (
    SELECT l.*
    FROM all_logs l
    JOIN bug_reports r ON r.bug_id = l.bug_id AND l.changed_at <= r.opening + 604800
    QUALIFY row_number() OVER (PARTITION BY log_name, l.bug_id ORDER BY changed_at DESC, what DESC NULLS LAST) = 1
)
SELECT bug_id, opening + 604800 AS as_of,
       max(what) FILTER (log_name = 'resolution_log') AS resolution,
       max(what) FILTER (log_name = 'assigned_to_log') AS assigned_to,
       max(what) FILTER (log_name = 'product_log') AS product,
       max(what) FILTER (log_name = 'op_sys_log') AS op_sys,
       max(what) FILTER (log_name = 'component_log') AS component,
       max(what) FILTER (log_name = 'status_log') AS status,
       max(what) FILTER (log_name = 'priority_log') AS priority,
       max(what) FILTER (log_name = 'severity_log') AS severity
FROM bug_reports
LEFT JOIN seen USING (bug_id)
WHERE opening IS NOT NULL
GROUP BY bug_id, opening
