-- needs: closed_bugs, all_logs
WITH filed AS (
    SELECT c.bug_id, l.log_name, count(*) AS n, count(DISTINCT [l.what]) AS variants
    FROM closed_bugs c
    JOIN all_logs l ON l.bug_id = c.bug_id AND l.who = c.reporter_id AND l.changed_at = c.opening
    GROUP BY ALL
)
SELECT p.bug_id, p.n AS product_rows, o.n AS os_rows, p.n * o.n AS key_rows,
       p.variants > 1 OR o.variants > 1 AS conflicting
FROM filed p
JOIN filed o ON o.bug_id = p.bug_id
WHERE p.log_name = 'product_log' AND o.log_name = 'op_sys_log' AND p.n * o.n > 1
