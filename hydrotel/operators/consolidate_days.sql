-- Per unit, day and recording: rows that day and their first and last time.
SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, recording_id,
       count(*) AS n_rows,
       min(recorded_at - INTERVAL 3 HOUR) AS first_time,
       max(recorded_at - INTERVAL 3 HOUR) AS last_time
FROM sensor_samples WHERE recorded_at IS NOT NULL
GROUP BY 1, 2, 3
