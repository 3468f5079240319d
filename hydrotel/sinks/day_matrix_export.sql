-- Rows of the day matrices of complete unit-days (last time at 23:59:59 or later):
-- row number in (Time, recording, seq) order, epoch seconds of the shifted time
-- and the 16 channels in canonical order.
WITH s AS (
    SELECT *, recorded_at - INTERVAL 3 HOUR AS t, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day
    FROM sensor_samples WHERE recorded_at IS NOT NULL
), c AS (
    SELECT unit, day FROM s GROUP BY unit, day HAVING strftime(max(t), '%H:%M:%S') >= '23:59:59'
)
SELECT unit, day, strftime(day, '%Y.%m.%d') || '-u' || unit || '.mat' AS file_name,
       row_number() OVER (PARTITION BY unit, day ORDER BY t, recording_id, seq) AS row_no,
       epoch_us(t) / 1e6 AS time_epoch,
       [Potencia, Paletas, Alabes, Pres_Abr_Pal, Pres_Cerr_Pal, Pres_Abr_Alab, Pres_Cerr_Alab, Cont_Potencia,
        Consigna_Pal, Consigna_Pot, Consigna_Alab, Salto_Reg, Velocidad, Frecuencia, ModoPotCon, FaseDiv2] AS data
FROM s JOIN c USING (unit, day)
