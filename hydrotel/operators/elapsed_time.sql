-- Row number of every sample within its unit-day, and elapsed seconds at 10 Hz.
SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, recording_id, seq,
       row_number() OVER (PARTITION BY unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE)
                          ORDER BY recorded_at, recording_id, seq) AS row_no,
       (row_number() OVER (PARTITION BY unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE)
                           ORDER BY recorded_at, recording_id, seq) - 1) / 10.0::DOUBLE AS t
FROM sensor_samples WHERE recorded_at IS NOT NULL
