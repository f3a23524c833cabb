-- needs: delivered_changes, all_logs
SELECT * FROM delivered_changes EXCEPT SELECT * FROM all_logs
