WITH rows AS (
    SELECT s.unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, Pres_Cerr_Alab - Pres_Abr_Alab AS dp,
           floor(Potencia / 5) AS power, floor(Alabes / 10) AS blade
    FROM sensor_samples s JOIN recordings r USING (recording_id)
    WHERE recorded_at IS NOT NULL AND len(list_distinct(r.channel_lengths)) <= 1 AND r.time_channel IS NOT NULL
      AND isfinite(Pres_Cerr_Alab - Pres_Abr_Alab) AND isfinite(Potencia) AND isfinite(Alabes)
),
points AS (SELECT unit, day, power, blade, count(*) AS n, sum(dp) AS total FROM rows GROUP BY ALL),
compared AS (
    SELECT p.*, (SELECT sum(e.total) / sum(e.n) FROM points e
                 WHERE e.unit = p.unit AND e.power = p.power AND e.blade = p.blade AND e.day < p.day) AS baseline
    FROM points p
)
SELECT unit, day, CAST(sum(n) AS BIGINT) AS n_samples, CAST(coalesce(sum(n) FILTER (baseline IS NOT NULL), 0) AS BIGINT) AS n_compared,
       sum(total) FILTER (baseline IS NOT NULL) / sum(n) FILTER (baseline IS NOT NULL) AS "mean_dP",
       sum(n * baseline) / sum(n) FILTER (baseline IS NOT NULL) AS "expected_dP"
FROM compared GROUP BY unit, day
