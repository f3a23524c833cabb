-- needs: feature_correlations
SELECT feature_b AS feature, r, (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature_b))::INT AS place
FROM feature_correlations
WHERE feature_a = 'label' AND feature_b <> 'label'
