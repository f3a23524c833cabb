-- needs: fenced_values
SELECT feature, count(*) AS n, min(value) AS minimum, least(min(value) FILTER (side IS NULL), q1) AS whisker_low,
       q1, median, q3, greatest(max(value) FILTER (side IS NULL), q3) AS whisker_high, max(value) AS maximum,
       count(side) AS outliers
FROM fenced_values
GROUP BY feature, q1, median, q3
