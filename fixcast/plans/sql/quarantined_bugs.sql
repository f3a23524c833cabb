-- needs: not_null_violations, creation_key_violations
SELECT bug_id, column_name, 'not_null' AS rule FROM not_null_violations
UNION ALL
SELECT bug_id, 'bug_id', 'unique' FROM creation_key_violations
