-- Per sample: elapsed seconds, power, blade angle and pressure difference with its limits.
SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
       (row_number() OVER (PARTITION BY unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE)
                           ORDER BY recorded_at, recording_id, seq) - 1) / 10.0::DOUBLE AS t,
       Potencia, Alabes * 0.27::DOUBLE AS blade_angle, Pres_Cerr_Alab - Pres_Abr_Alab AS "dP",
       CASE WHEN isnan(Pres_Cerr_Alab - Pres_Abr_Alab) THEN NULL
            ELSE (Pres_Cerr_Alab - Pres_Abr_Alab) > 0.45 OR (Pres_Cerr_Alab - Pres_Abr_Alab) < -0.45 END AS outside,
       0.45::DOUBLE AS upper, -0.45::DOUBLE AS lower
FROM sensor_samples WHERE recorded_at IS NOT NULL
