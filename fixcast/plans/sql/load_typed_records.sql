-- needs: import_csv_exports
SELECT file_id, line_no, source_table, exported_at, try_cast(id AS BIGINT) AS bug_id, what,
       try_cast(changed_at AS BIGINT) AS changed_at, try_cast(who AS BIGINT) AS who, current_resolution,
       current_status, try_cast(opening AS BIGINT) AS opening, try_cast(reporter AS BIGINT) AS reporter
FROM import_csv_exports i
JOIN export_lines USING (file_id, line_no, source_table)
WHERE id <> '' AND list_bool_and(list_transform(
    [id, i.changed_at, i.who, i.opening, i.reporter],
    lambda v: coalesce(v, '') = '' OR (regexp_full_match(v, ' *[+-]?[0-9]+ *') AND try_cast(v AS BIGINT) NOTNULL)))
