-- Starts and stops on Frecuencia between consecutive samples of each unit,
-- counted on the day of the later sample.
WITH s AS (
    SELECT unit, recording_id, seq, recorded_at - INTERVAL 3 HOUR AS t,
           CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
           CASE WHEN isnan(Frecuencia) THEN NULL ELSE Frecuencia END AS v
    FROM sensor_samples WHERE recorded_at IS NOT NULL
), w AS (
    SELECT *, lag(v) OVER (PARTITION BY unit ORDER BY t, recording_id, seq) AS prev FROM s
)
SELECT unit, day,
       count(*) FILTER (WHERE prev = 0 AND v > 0) AS starts,
       count(*) FILTER (WHERE prev > 0 AND v = 0) AS stops,
       count(*) FILTER (WHERE (prev = 0 AND v > 0) OR (prev > 0 AND v = 0)) AS total
FROM w GROUP BY unit, day
