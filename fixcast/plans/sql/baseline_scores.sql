-- needs: bug_features, bug_split, naive_bayes_predictions
SELECT model, bug_id, split, label, score, (score > 0.5)::INT AS prediction
FROM (
    SELECT 'Assignee Rate' AS model, bug_id, success_assignee AS score FROM bug_features
    UNION ALL
    SELECT 'Reporter Rate', bug_id, success_reporter FROM bug_features
    UNION ALL
    SELECT 'Naive Bayes', bug_id, round(probability, 6) FROM naive_bayes_predictions
)
JOIN bug_split USING (bug_id)
WHERE split <> 'train'
