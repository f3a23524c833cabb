-- needs: refresh_bug_tables, category_codes, person_success_rates
-- The label and the unscaled features of the bugs that the deliveries add, under the old codes and rates.
SELECT bug_id,
       unnest(['label', 'open_time', 'assignments', 'cc', 'product', 'os', 'success_assignee', 'success_reporter',
               'component', 'social', 'equal']) AS feature,
       unnest([(outcome = 'FIXED')::INT, closing - opening, assignments, cc, p.code,
               coalesce(list_position(['Windows', 'Mac', 'Linux', 'Unix', 'Solaris', 'All'],
                                      regexp_extract(os, 'Windows|Mac|Linux|Unix|Solaris|All')), 0),
               a.success_rate, r.success_rate, c.code, social, (reporter_id = assignee_id)::INT]::DOUBLE[]) AS value
FROM refresh_bug_tables b
LEFT JOIN category_codes p ON p.field = 'product' AND p.value = b.product
LEFT JOIN category_codes c ON c.field = 'component' AND c.value = b.component
LEFT JOIN person_success_rates a ON a.role = 'assignee' AND a.person_id = b.assignee_id
LEFT JOIN person_success_rates r ON r.role = 'reporter' AND r.person_id = b.reporter_id
WHERE change = 'inserted'
