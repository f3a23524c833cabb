-- needs: all_logs
WITH cells AS (
    SELECT log_name AS table_name, [bug_id::TEXT, what, changed_at::TEXT, who::TEXT] AS whole,
           unnest(['bug_id', 'what', 'changed_at', 'who']) AS column_name, unnest(whole) AS value
    FROM all_logs
    UNION ALL
    SELECT 'bug_reports', [bug_id::TEXT, current_resolution, current_status, opening::TEXT, reporter::TEXT] AS whole,
           unnest(['bug_id', 'current_resolution', 'current_status', 'opening', 'reporter']), unnest(whole)
    FROM bug_reports
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(DISTINCT whole) AS repeated_rows,
       count(*) - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_count,
       if(column_name = 'what' OR column_name LIKE 'current%', max(length(value)), NULL)::INT AS max_length
FROM cells
GROUP BY table_name, column_name
