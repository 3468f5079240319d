-- Recorder time and plant time (3 hours earlier) of every distinct sample.
SELECT DISTINCT recording_id, seq, recorded_at, recorded_at - INTERVAL 3 HOUR AS "Time"
FROM sensor_samples
