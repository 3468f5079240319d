-- Canonical channels that are null in every sample of a unit-day.
WITH c AS (
    SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
           count(Potencia) AS Potencia, count(Paletas) AS Paletas, count(Alabes) AS Alabes,
           count(Pres_Abr_Pal) AS Pres_Abr_Pal, count(Pres_Cerr_Pal) AS Pres_Cerr_Pal,
           count(Pres_Abr_Alab) AS Pres_Abr_Alab, count(Pres_Cerr_Alab) AS Pres_Cerr_Alab,
           count(Cont_Potencia) AS Cont_Potencia, count(Consigna_Pal) AS Consigna_Pal,
           count(Consigna_Pot) AS Consigna_Pot, count(Consigna_Alab) AS Consigna_Alab,
           count(Salto_Reg) AS Salto_Reg, count(Velocidad) AS Velocidad, count(Frecuencia) AS Frecuencia,
           count(ModoPotCon) AS ModoPotCon, count(FaseDiv2) AS FaseDiv2
    FROM sensor_samples WHERE recorded_at IS NOT NULL GROUP BY 1, 2
)
SELECT unit, day, channel FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (unit, day)) INTO NAME channel VALUE n)
WHERE n = 0
