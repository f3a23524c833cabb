-- needs: bug_features
-- The label and the features with one row per bug and column.
UNPIVOT (SELECT bug_id, COLUMNS(* EXCLUDE bug_id)::DOUBLE FROM bug_features)
ON COLUMNS(* EXCLUDE bug_id) INTO NAME feature VALUE value
