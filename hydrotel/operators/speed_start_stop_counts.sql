-- Starts, stops and boundary states on Velocidad per unit-day.
WITH s AS (
    SELECT unit, recording_id, seq, recorded_at - INTERVAL 3 HOUR AS t,
           CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, Velocidad AS raw,
           CASE WHEN isnan(Velocidad) THEN NULL ELSE Velocidad END AS v
    FROM sensor_samples WHERE recorded_at IS NOT NULL
), w AS (
    SELECT *,
           lag(v) OVER (PARTITION BY unit, day ORDER BY t, recording_id, seq) AS prev,
           row_number() OVER (PARTITION BY unit, day ORDER BY t, recording_id, seq) AS rn,
           row_number() OVER (PARTITION BY unit, day ORDER BY t DESC, recording_id DESC, seq DESC) AS rn_desc
    FROM s
), d AS (
    SELECT unit, day, count(raw) AS n_present,
           count(*) FILTER (WHERE prev = 0 AND v > 0) AS starts,
           count(*) FILTER (WHERE prev > 0 AND v = 0) AS stops,
           max(CASE WHEN rn = 1 THEN CASE WHEN v > 0 THEN 1 ELSE 0 END END) AS first_on,
           max(CASE WHEN rn_desc = 1 THEN CASE WHEN v > 0 THEN 1 ELSE 0 END END) AS last_on
    FROM w GROUP BY unit, day
)
SELECT unit, day,
       CAST(CASE WHEN n_present = 0 THEN 0 ELSE starts END AS BIGINT) AS starts,
       CAST(CASE WHEN n_present = 0 THEN 0 ELSE stops END AS BIGINT) AS stops,
       CAST(CASE WHEN n_present = 0 THEN 0 ELSE starts + stops END AS BIGINT) AS total,
       CASE WHEN n_present = 0 THEN 'Desconocido' WHEN first_on = 1 THEN 'Encendida' ELSE 'Apagada' END AS first_state,
       CASE WHEN n_present = 0 THEN 'Desconocido' WHEN last_on = 1 THEN 'Encendida' ELSE 'Apagada' END AS last_state
FROM d
