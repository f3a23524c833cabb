-- needs: new_bug_values, feature_values, bug_split
WITH sets AS (
    SELECT feature, value, false AS is_new FROM feature_values JOIN bug_split USING (bug_id) WHERE split = 'train'
    UNION ALL
    SELECT feature, value, true FROM new_bug_values
), factors AS (
    SELECT feature, CASE WHEN feature = 'label' THEN 1 WHEN min(value) = max(value) THEN 0
                         ELSE 1 / stddev_pop(value) END AS factor
    FROM feature_values GROUP BY feature
), shares AS (
    SELECT feature, is_new, value * factor AS scaled,
           count(value) FILTER (is_new) OVER up_to / nullif(count(value) FILTER (is_new) OVER whole, 0)
           - count(value) FILTER (NOT is_new) OVER up_to / count(value) FILTER (NOT is_new) OVER whole AS gap
    FROM sets JOIN factors USING (feature)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value * factor)
)
SELECT feature, count(*) FILTER (NOT is_new) AS train_bugs, count(*) FILTER (is_new) AS new_bugs,
       count(*) FILTER (scaled IS NULL) AS unknown_bugs,
       avg(scaled) FILTER (is_new) - avg(scaled) FILTER (NOT is_new) AS mean_shift, max(abs(gap)) AS distance
FROM shares GROUP BY feature HAVING train_bugs > 0 AND new_bugs > 0
