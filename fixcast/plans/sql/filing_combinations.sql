-- needs: closed_bugs
-- One row per combination of a closed bug's filing rows in the product and system logs.
SELECT c.bug_id, p.what AS product, o.what AS os
FROM closed_bugs c
JOIN product_log p ON p.bug_id = c.bug_id AND p.who = c.reporter_id AND p.changed_at = c.opening
JOIN op_sys_log o ON o.bug_id = c.bug_id AND o.who = c.reporter_id AND o.changed_at = c.opening
