-- needs: closed_bugs, latest_component
SELECT assignee_id, reporter_id, bug_id, component,
       count(*) OVER (PARTITION BY assignee_id, reporter_id) AS social
FROM closed_bugs
JOIN latest_component USING (bug_id)
WHERE component IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY assignee_id, reporter_id ORDER BY bug_id) = 1
