-- Seconds from 1970-01-01 to the plant time of every distinct timed sample.
SELECT DISTINCT recording_id, seq, recorded_at - INTERVAL 3 HOUR AS "Time",
       epoch_us(recorded_at - INTERVAL 3 HOUR) / 1000000.0::DOUBLE AS time_epoch
FROM sensor_samples WHERE recorded_at IS NOT NULL
