-- needs: field_value_intervals, closed_bugs
SELECT a.value AS from_address, b.value AS to_address, count(*) AS handovers, count(DISTINCT a.bug_id) AS bugs,
       count(DISTINCT c.bug_id) AS fixed_bugs, avg(a.valid_to - a.valid_from) AS mean_wait
FROM field_value_intervals a
JOIN field_value_intervals b ON b.log_name = a.log_name AND b.bug_id = a.bug_id AND b.interval_no = a.interval_no + 1
LEFT JOIN closed_bugs c ON c.bug_id = a.bug_id AND c.outcome = 'FIXED'
WHERE a.log_name = 'assigned_to_log' AND a.value <> '' AND b.value <> ''
GROUP BY a.value, b.value
