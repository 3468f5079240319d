-- Unit-days with samples whose report name is not in the report list.
SELECT DISTINCT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
       strftime(CAST(recorded_at - INTERVAL 3 HOUR AS DATE), '%Y.%m.%d') || '-u' || unit || '.xlsx' AS report_name
FROM sensor_samples
WHERE recorded_at IS NOT NULL
  AND strftime(CAST(recorded_at - INTERVAL 3 HOUR AS DATE), '%Y.%m.%d') || '-u' || unit || '.xlsx'
      NOT IN (SELECT report_name FROM report_files)
