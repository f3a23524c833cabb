-- needs: field_value_intervals
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', make_timestamp(min(changed_at) * 1000000)),
                                  make_timestamp(max(changed_at) * 1000000), INTERVAL 1 MONTH)) AS moment
    FROM status_log
)
SELECT moment::DATE AS month_start, value AS status, count(*) AS bugs, avg(epoch(moment) - valid_from) AS mean_age
FROM field_value_intervals
JOIN months ON valid_from <= epoch(moment) AND (valid_to IS NULL OR valid_to > epoch(moment))
WHERE log_name = 'status_log' AND value IS NOT NULL
GROUP BY moment, value
