-- needs: import_csv_exports
WITH numbers AS (
    SELECT file_id, line_no, source_table, unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['id', 'changed_at', 'who', 'opening', 'reporter']) AS name,
           unnest([id, changed_at, who, opening, reporter]) AS text
    FROM import_csv_exports
), readable_files AS (
    SELECT file_id FROM export_lines WHERE line_no = 1 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT file_id, line_no, source_table, 'unreadable ' || name AS reason, text
FROM numbers
WHERE (name = 'id' OR text <> '')
  AND (try_cast(text AS BIGINT) IS NULL OR NOT regexp_full_match(text, ' *[+-]?[0-9]+ *'))
QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY place) = 1
UNION ALL
SELECT file_id, line_no, source_table,
       if(file_id IN (SELECT file_id FROM readable_files), 'invalid quoting', 'unreadable header'), line
FROM export_lines
ANTI JOIN import_csv_exports USING (file_id, line_no)
WHERE line_no <> 1 AND line <> ''
