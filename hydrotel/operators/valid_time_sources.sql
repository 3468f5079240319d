-- Recordings with a time channel and at least one sample with a recorder time.
WITH c AS (
    SELECT recording_id, count(DISTINCT seq) AS n_valid
    FROM sensor_samples WHERE recorded_at IS NOT NULL GROUP BY 1
)
SELECT r.recording_id, r.unit, c.n_valid
FROM recordings r JOIN c USING (recording_id)
WHERE r.time_channel IS NOT NULL
