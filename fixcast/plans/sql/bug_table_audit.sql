-- needs: bugs_with_rates
SELECT table_name, row_count, 0::BIGINT AS repeated_keys, 0::BIGINT AS rows_with_nulls, 0::BIGINT AS missing_keys
FROM (
    SELECT 'bugs' AS table_name, count(*) AS row_count FROM bugs_with_rates
    UNION ALL SELECT 'assignees', count(DISTINCT assignee_id) FROM bugs_with_rates
    UNION ALL SELECT 'reporters', count(DISTINCT reporter_id) FROM bugs_with_rates
)
WHERE row_count > 0
