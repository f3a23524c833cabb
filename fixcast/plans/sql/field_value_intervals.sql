-- needs: all_logs
WITH moments AS (
    SELECT log_name, bug_id, changed_at, max(what) AS value
    FROM all_logs
    WHERE changed_at IS NOT NULL AND log_name <> 'cc_log'
    GROUP BY ALL
), starts AS (
    SELECT * FROM moments
    WINDOW field AS (PARTITION BY log_name, bug_id ORDER BY changed_at)
    QUALIFY row_number() OVER field = 1 OR value IS DISTINCT FROM lag(value) OVER field
)
SELECT log_name, bug_id, (row_number() OVER history)::INT AS interval_no, value, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY log_name, bug_id ORDER BY changed_at)
