-- needs: import_csv_exports, load_typed_records
SELECT l.file_id, l.source_table, count(t.line_no) AS accepted, count(i.line_no) - accepted AS rejected,
       count(*) - count(i.line_no) AS quarantined
FROM export_lines l
LEFT JOIN import_csv_exports i ON i.file_id = l.file_id AND i.line_no = l.line_no
LEFT JOIN load_typed_records t ON t.file_id = l.file_id AND t.line_no = l.line_no
WHERE l.line_no <> 1 AND l.line <> ''
GROUP BY l.file_id, l.source_table
