-- Every start and stop on Frecuencia, at the later of its two samples.
WITH s AS (
    SELECT unit, recording_id, seq, recorded_at - INTERVAL 3 HOUR AS t,
           CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
           CASE WHEN isnan(Frecuencia) THEN NULL ELSE Frecuencia END AS v
    FROM sensor_samples WHERE recorded_at IS NOT NULL
), w AS (
    SELECT *, lag(v) OVER (PARTITION BY unit, day ORDER BY t, recording_id, seq) AS prev FROM s
)
SELECT unit, day, recording_id, seq, t AS "Time",
       CASE WHEN prev = 0 AND v > 0 THEN 'start' ELSE 'stop' END AS kind
FROM w
WHERE (prev = 0 AND v > 0) OR (prev > 0 AND v = 0)
