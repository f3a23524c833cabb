-- needs: latest_component, category_codes
SELECT r.bug_id, p.what AS product, l.component, pc.code AS product_code, cc.code AS component_code
FROM bug_reports r
LEFT JOIN latest_component l ON l.bug_id = r.bug_id
LEFT JOIN (
    SELECT * FROM product_log
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY changed_at DESC, what DESC NULLS LAST) = 1
) p ON p.bug_id = r.bug_id
LEFT JOIN category_codes pc ON pc.field = 'product' AND pc.value = p.what
LEFT JOIN category_codes cc ON cc.field = 'component' AND cc.value = l.component
WHERE r.current_status IS NULL OR r.current_status NOT IN ('RESOLVED', 'CLOSED', 'VERIFIED')
