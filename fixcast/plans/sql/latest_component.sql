SELECT bug_id, what AS component, changed_at
FROM component_log
WHERE changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY changed_at DESC, what DESC NULLS LAST) = 1
