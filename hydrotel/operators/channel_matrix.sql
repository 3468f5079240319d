-- The 16 channels in canonical order, and position 13 (Frecuencia) read back.
SELECT DISTINCT recording_id, seq,
       [Potencia, Paletas, Alabes, Pres_Abr_Pal, Pres_Cerr_Pal, Pres_Abr_Alab, Pres_Cerr_Alab,
        Cont_Potencia, Consigna_Pal, Consigna_Pot, Consigna_Alab, Salto_Reg, Velocidad,
        Frecuencia, ModoPotCon, FaseDiv2] AS data,
       Frecuencia AS at13
FROM sensor_samples
