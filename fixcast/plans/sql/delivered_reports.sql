-- needs: load_typed_records
SELECT bug_id, current_resolution, current_status, opening, reporter, exported_at
FROM load_typed_records
WHERE source_table = 'reports'
QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1
