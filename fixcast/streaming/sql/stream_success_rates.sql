-- needs: upsert_reports
SELECT reporter AS reporter_id, count(*) AS total, count(*) FILTER (current_resolution = 'FIXED') AS fixed_bugs,
       fixed_bugs / total AS success_rate
FROM upsert_reports
WHERE current_status IN ('RESOLVED', 'CLOSED', 'VERIFIED') AND current_resolution <> 'DUPLICATE'
  AND reporter IS NOT NULL
GROUP BY reporter
