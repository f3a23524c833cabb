-- needs: baseline_scores
SELECT s.model, count(*) AS n,
       count(*) FILTER (s.prediction = s.label AND r.prediction <> r.label) AS wins,
       count(*) FILTER (s.prediction <> s.label AND r.prediction = r.label) AS losses,
       (wins - losses) / nullif(sqrt(wins + losses), 0) AS z
FROM baseline_scores s
JOIN baseline_scores r ON r.bug_id = s.bug_id AND r.model = 'Reporter Rate'
WHERE s.split = 'test' AND s.model <> r.model
GROUP BY s.model
