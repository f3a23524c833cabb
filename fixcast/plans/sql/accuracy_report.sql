-- needs: baseline_scores
SELECT *, correct / n AS accuracy,
       printf('%.4f%%', round_even(correct * 1000000 / n, 0) / 10000) AS accuracy_text,
       correct = max(correct) OVER (PARTITION BY split) AS best
FROM (
    SELECT model, split, count(*) AS n, count(*) FILTER (prediction = label) AS correct
    FROM baseline_scores
    GROUP BY model, split
)
