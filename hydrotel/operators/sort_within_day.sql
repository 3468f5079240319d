-- Position of every sample within its unit-day in (Time, recording_id, seq) order.
SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
       row_number() OVER (PARTITION BY unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE)
                          ORDER BY recorded_at, recording_id, seq) AS pos,
       recording_id, seq, recorded_at - INTERVAL 3 HOUR AS "Time"
FROM sensor_samples WHERE recorded_at IS NOT NULL
