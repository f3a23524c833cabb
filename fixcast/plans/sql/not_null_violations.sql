-- needs: resolved_reports, closed_bugs, filing_combinations, latest_component
SELECT bug_id, 'opening' AS column_name FROM resolved_reports WHERE opening IS NULL
UNION SELECT bug_id, 'reporter_id' FROM resolved_reports WHERE reporter_id IS NULL
UNION SELECT bug_id, 'assignee_id' FROM resolved_reports WHERE assignee_id IS NULL
UNION SELECT bug_id, 'product' FROM filing_combinations WHERE product IS NULL
UNION SELECT bug_id, 'os' FROM filing_combinations WHERE os IS NULL
UNION SELECT bug_id, 'component' FROM closed_bugs JOIN latest_component USING (bug_id) WHERE component IS NULL
