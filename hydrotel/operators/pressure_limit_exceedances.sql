-- Per unit-day: pressure differences outside +-0.45 bar and their range.
WITH s AS (
    SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
           CASE WHEN isnan(Pres_Cerr_Alab - Pres_Abr_Alab) THEN NULL ELSE Pres_Cerr_Alab - Pres_Abr_Alab END AS dp
    FROM sensor_samples WHERE recorded_at IS NOT NULL
)
SELECT unit, day, count(*) AS n_samples, count(dp) AS n_valid,
       count(*) FILTER (WHERE dp > 0.45) AS n_above, count(*) FILTER (WHERE dp < -0.45) AS n_below,
       max(dp) AS "max_dP", min(dp) AS "min_dP"
FROM s GROUP BY 1, 2
