-- Per unit-day: sample count, first and last time, last time at 23:59:59 or later.
SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
       count(*) AS n_samples,
       min(recorded_at - INTERVAL 3 HOUR) AS first_time,
       max(recorded_at - INTERVAL 3 HOUR) AS last_time,
       strftime(max(recorded_at - INTERVAL 3 HOUR), '%H:%M:%S') >= '23:59:59' AS is_complete
FROM sensor_samples WHERE recorded_at IS NOT NULL
GROUP BY 1, 2
