-- needs: bugs_with_rates
SELECT role, person_id, count(*) AS total, count(*) FILTER (outcome = 'FIXED') AS fixed_bugs,
       fixed_bugs / total AS success_rate
FROM (
    SELECT 'assignee' AS role, assignee_id AS person_id, outcome FROM bugs_with_rates
    UNION ALL
    SELECT 'reporter', reporter_id, outcome FROM bugs_with_rates
)
GROUP BY role, person_id
