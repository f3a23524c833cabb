-- Closed, non-duplicate reports with their latest resolution change, before any null check.
SELECT r.bug_id, r.current_resolution AS outcome, r.opening, l.changed_at AS closing,
       r.reporter AS reporter_id, l.who AS assignee_id
FROM bug_reports r
JOIN (
    SELECT bug_id, changed_at, who
    FROM resolution_log
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY changed_at DESC, who DESC NULLS LAST) = 1
) l USING (bug_id)
WHERE r.current_status IN ('RESOLVED', 'CLOSED', 'VERIFIED') AND r.current_resolution <> 'DUPLICATE'
