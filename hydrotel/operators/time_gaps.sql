-- Per unit-day, each step longer than one second between consecutive samples in
-- (Time, recording, seq) order: the times on both sides and its length.
WITH s AS (
    SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, recorded_at - INTERVAL 3 HOUR AS t,
           recording_id, seq
    FROM sensor_samples WHERE recorded_at IS NOT NULL
), w AS (
    SELECT *, lag(t) OVER (PARTITION BY unit, day ORDER BY t, recording_id, seq) AS prev FROM s
)
SELECT unit, day, prev AS gap_start, t AS gap_end, (epoch_us(t) - epoch_us(prev)) / 1e6 AS seconds
FROM w WHERE prev IS NOT NULL AND (epoch_us(t) - epoch_us(prev)) / 1e6 > 1.0
