-- Daily Frecuencia starts and stops and complete days, summed per unit and month.
WITH s AS (
    SELECT unit, recording_id, seq, recorded_at - INTERVAL 3 HOUR AS t,
           CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, Frecuencia AS raw,
           CASE WHEN isnan(Frecuencia) THEN NULL ELSE Frecuencia END AS v
    FROM sensor_samples WHERE recorded_at IS NOT NULL
), w AS (
    SELECT *, lag(v) OVER (PARTITION BY unit, day ORDER BY t, recording_id, seq) AS prev FROM s
), d AS (
    SELECT unit, day, count(raw) AS n_present, max(t) AS last_time,
           count(*) FILTER (WHERE prev = 0 AND v > 0) AS starts,
           count(*) FILTER (WHERE prev > 0 AND v = 0) AS stops
    FROM w GROUP BY unit, day
)
SELECT unit, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) AS days,
       CAST(sum(CASE WHEN n_present = 0 THEN 0 ELSE starts END) AS BIGINT) AS starts,
       CAST(sum(CASE WHEN n_present = 0 THEN 0 ELSE stops END) AS BIGINT) AS stops,
       CAST(sum(CASE WHEN n_present = 0 THEN 0 ELSE starts + stops END) AS BIGINT) AS total,
       count(*) FILTER (WHERE strftime(last_time, '%H:%M:%S') >= '23:59:59') AS complete_days
FROM d GROUP BY unit, date_trunc('month', day)
