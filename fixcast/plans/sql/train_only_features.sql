-- needs: scaled_values
PIVOT (SELECT bug_id, split, label, feature, value FROM scaled_values WHERE fitted_on = 'train_only')
ON feature IN ('open_time', 'assignments', 'cc', 'product', 'os', 'success_assignee', 'success_reporter',
               'component', 'social', 'equal')
USING first(value)
