-- needs: all_logs
WITH pieces AS (
    SELECT bug_id, log_name, unnest(string_split(coalesce(what, ''), ',')) AS piece
    FROM all_logs
    WHERE log_name IN ('assigned_to_log', 'cc_log')
), addresses AS (
    SELECT *, nullif(translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
              AS address
    FROM pieces
)
SELECT bug_id, count(DISTINCT address) FILTER (log_name = 'assigned_to_log') AS assignees,
       count(DISTINCT address) FILTER (log_name = 'cc_log') AS watchers,
       assignees + watchers - count(DISTINCT address) AS watching_assignees
FROM addresses
GROUP BY bug_id
