-- Blade servo pressure difference and whether it lies strictly outside +-0.45 bar.
SELECT DISTINCT recording_id, seq, Pres_Cerr_Alab - Pres_Abr_Alab AS "dP",
       CASE WHEN isnan(Pres_Cerr_Alab - Pres_Abr_Alab) THEN NULL
            ELSE (Pres_Cerr_Alab - Pres_Abr_Alab) > 0.45 OR (Pres_Cerr_Alab - Pres_Abr_Alab) < -0.45 END AS outside
FROM sensor_samples
