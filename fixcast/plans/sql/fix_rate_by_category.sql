-- needs: all_closed_bug_table
SELECT CASE grouping(b.product, b.component) WHEN 0 THEN 'component' WHEN 1 THEN 'product' ELSE 'all' END AS level,
       coalesce(b.product, '') AS product, coalesce(b.component, '') AS component, count(*) AS bugs,
       count(*) FILTER (outcome = 'FIXED') AS fixed_bugs, fixed_bugs / bugs AS fix_rate,
       median((closing - opening)::DOUBLE) AS median_open_time
FROM all_closed_bug_table b
GROUP BY ROLLUP (b.product, b.component)
HAVING count(*) > 0
