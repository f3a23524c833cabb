-- needs: fenced_values
SELECT bug_id, feature, value, side FROM fenced_values WHERE side IS NOT NULL
