-- needs: closed_bugs
SELECT what AS first_resolution, outcome, count(*) AS bugs,
       count(*) / sum(count(*)) OVER (PARTITION BY what) AS share, avg(closing - changed_at) AS mean_delay
FROM closed_bugs
JOIN (
    SELECT * FROM resolution_log
    WHERE changed_at IS NOT NULL AND what <> ''
    QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY changed_at, what) = 1
) USING (bug_id)
GROUP BY what, outcome
