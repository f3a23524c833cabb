-- needs: feature_values
SELECT a.feature AS feature_a, b.feature AS feature_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS r,
       round_even(r, 2) AS r_rounded
FROM feature_values a
JOIN feature_values b USING (bug_id)
GROUP BY a.feature, b.feature
