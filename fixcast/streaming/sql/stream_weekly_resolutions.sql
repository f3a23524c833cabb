SELECT date_trunc('week', make_timestamp(changed_at * 1000000))::DATE AS week_start, what AS resolution,
       count(*) AS changes, min(changed_at) AS first_at, max(changed_at) AS last_at
FROM (SELECT DISTINCT * FROM resolution_log WHERE changed_at IS NOT NULL AND what <> '')
GROUP BY week_start, what
