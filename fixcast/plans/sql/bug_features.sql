-- needs: bugs_with_rates, category_codes
SELECT b.bug_id, (b.outcome = 'FIXED')::INT AS label, b.closing - b.opening AS open_time,
       b.assignments, b.cc, p.code AS product,
       coalesce(list_position(['Windows', 'Mac', 'Linux', 'Unix', 'Solaris', 'All'],
                              regexp_extract(b.os, 'Windows|Mac|Linux|Unix|Solaris|All')), 0)::INT AS os,
       b.success_assignee, b.success_reporter, c.code AS component, b.social,
       (b.reporter_id = b.assignee_id)::INT AS equal
FROM bugs_with_rates b
JOIN category_codes p ON p.field = 'product' AND p.value = b.product
JOIN category_codes c ON c.field = 'component' AND c.value = b.component
