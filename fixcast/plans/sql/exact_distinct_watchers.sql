-- needs: latest_component
SELECT component, period, count(*) AS entries, count(DISTINCT what) AS watchers
FROM (
    SELECT component, what, unnest([year(make_timestamp(cc_log.changed_at * 1000000))::TEXT, 'all']) AS period
    FROM cc_log
    JOIN latest_component USING (bug_id)
    WHERE cc_log.changed_at IS NOT NULL AND what <> '' AND component IS NOT NULL
)
GROUP BY component, period
