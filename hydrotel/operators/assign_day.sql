-- Plant time and calendar day of every distinct sample with a recorder time.
SELECT DISTINCT recording_id, seq, unit, recorded_at - INTERVAL 3 HOUR AS "Time",
       CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day
FROM sensor_samples WHERE recorded_at IS NOT NULL
