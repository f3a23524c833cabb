-- needs: closed_bugs, all_logs
SELECT log_name,
       CASE WHEN who IS NULL THEN 'unknown'
            WHEN who = reporter_id AND changed_at = opening THEN 'filing'
            WHEN who = assignee_id THEN 'assignee'
            WHEN who = reporter_id THEN 'reporter'
            ELSE 'other' END AS author,
       count(*) AS changes, count(DISTINCT bug_id) AS bugs,
       count(*) / sum(count(*)) OVER (PARTITION BY log_name) AS share
FROM all_logs
JOIN closed_bugs USING (bug_id)
GROUP BY log_name, author
