-- needs: filing_combinations
SELECT bug_id, min(product) AS product, min(os) AS os
FROM filing_combinations
GROUP BY bug_id
HAVING count(*) = 1 AND count(product) = 1 AND count(os) = 1
