WITH parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM export_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT l.file_id, l.line_no, l.source_table,
       l.fields[list_position(h.fields, 'id')] AS id,
       l.fields[list_position(h.fields, 'what')] AS what,
       l.fields[list_position(h.fields, 'when')] AS changed_at,
       l.fields[list_position(h.fields, 'who')] AS who,
       l.fields[list_position(h.fields, 'current_resolution')] AS current_resolution,
       l.fields[list_position(h.fields, 'current_status')] AS current_status,
       l.fields[list_position(h.fields, 'opening')] AS opening,
       l.fields[list_position(h.fields, 'reporter')] AS reporter
FROM parsed l
JOIN parsed h ON h.file_id = l.file_id AND h.line_no = 1
WHERE l.line_no <> 1 AND l.line <> ''
