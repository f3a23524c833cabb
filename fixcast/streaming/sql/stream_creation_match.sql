SELECT DISTINCT r.bug_id, p.what AS product, o.what AS os, r.opening
FROM bug_reports r
JOIN product_log p ON p.bug_id = r.bug_id AND p.who = r.reporter AND p.changed_at = r.opening
JOIN op_sys_log o ON o.bug_id = r.bug_id AND o.who = r.reporter AND o.changed_at = r.opening
WHERE p.what IS NOT NULL AND o.what IS NOT NULL
