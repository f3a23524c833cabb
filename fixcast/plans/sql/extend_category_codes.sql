-- needs: category_codes, load_typed_records
SELECT field, value, code, false AS is_new FROM category_codes
UNION ALL
SELECT source_table, what,
       ((SELECT count(*) FROM category_codes WHERE field = source_table) - 1
        + row_number() OVER (PARTITION BY source_table ORDER BY min([file_id, line_no])))::INT, true
FROM load_typed_records
ANTI JOIN category_codes ON field = source_table AND value = what
WHERE source_table IN ('product', 'component') AND what IS NOT NULL
GROUP BY source_table, what
