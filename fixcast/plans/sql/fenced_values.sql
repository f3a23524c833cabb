-- needs: feature_values
-- Each value with its column's quartiles, and the side on which it is an outlier.
SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN value > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM feature_values
JOIN (
    SELECT feature, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM feature_values
    GROUP BY feature
) USING (feature)
