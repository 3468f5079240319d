-- State of the first and last sample of each unit-day on Frecuencia.
WITH s AS (
    SELECT unit, recording_id, seq, recorded_at - INTERVAL 3 HOUR AS t,
           CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, Frecuencia AS raw,
           CASE WHEN isnan(Frecuencia) THEN NULL ELSE Frecuencia END AS v
    FROM sensor_samples WHERE recorded_at IS NOT NULL
), w AS (
    SELECT *,
           row_number() OVER (PARTITION BY unit, day ORDER BY t, recording_id, seq) AS rn,
           row_number() OVER (PARTITION BY unit, day ORDER BY t DESC, recording_id DESC, seq DESC) AS rn_desc
    FROM s
), d AS (
    SELECT unit, day, count(raw) AS n_present,
           max(CASE WHEN rn = 1 THEN CASE WHEN v > 0 THEN 1 ELSE 0 END END) AS first_on,
           max(CASE WHEN rn_desc = 1 THEN CASE WHEN v > 0 THEN 1 ELSE 0 END END) AS last_on
    FROM w GROUP BY unit, day
)
SELECT unit, day,
       CASE WHEN n_present = 0 THEN 'Desconocido' WHEN first_on = 1 THEN 'Encendida' ELSE 'Apagada' END AS first_state,
       CASE WHEN n_present = 0 THEN 'Desconocido' WHEN last_on = 1 THEN 'Encendida' ELSE 'Apagada' END AS last_state
FROM d
