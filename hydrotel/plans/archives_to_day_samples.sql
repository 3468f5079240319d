-- Timed rows of accepted recordings: equal channel lengths, a time channel and a
-- listed archive.  Plant time is recorder time minus 3 hours; repeats are kept.
WITH ok AS (
    SELECT recording_id FROM recordings
    WHERE len(list_distinct(channel_lengths)) <= 1
      AND time_channel IS NOT NULL
      AND archive_id IN (SELECT archive_id FROM upload_archives)
)
SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, recorded_at - INTERVAL 3 HOUR AS "Time",
       recording_id, seq, Potencia, Paletas, Alabes, Pres_Abr_Pal, Pres_Cerr_Pal, Pres_Abr_Alab, Pres_Cerr_Alab,
       Cont_Potencia, Consigna_Pal, Consigna_Pot, Consigna_Alab, Salto_Reg, Velocidad, Frecuencia, ModoPotCon,
       FaseDiv2, extra
FROM sensor_samples
WHERE recorded_at IS NOT NULL AND recording_id IN (SELECT recording_id FROM ok)
