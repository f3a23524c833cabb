SELECT bug_id, changed_at AS closing, who AS assignee_id, what AS resolution
FROM resolution_log
WHERE changed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bug_id ORDER BY changed_at DESC, who DESC NULLS LAST, what DESC NULLS LAST) = 1
