-- Matrix and report file names of every unit-day with samples.
SELECT DISTINCT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
       strftime(CAST(recorded_at - INTERVAL 3 HOUR AS DATE), '%Y.%m.%d') || '-u' || unit || '.mat' AS mat_name,
       strftime(CAST(recorded_at - INTERVAL 3 HOUR AS DATE), '%Y.%m.%d') || '-u' || unit || '.xlsx' AS report_name
FROM sensor_samples WHERE recorded_at IS NOT NULL
