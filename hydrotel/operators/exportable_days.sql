-- Complete unit-days: the last sample is at 23:59:59 or later.
SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, true AS is_complete
FROM sensor_samples WHERE recorded_at IS NOT NULL
GROUP BY 1, 2
HAVING strftime(max(recorded_at - INTERVAL 3 HOUR), '%H:%M:%S') >= '23:59:59'
