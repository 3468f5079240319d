WITH rows AS (
    SELECT DISTINCT ON (recording_id, seq) s.* FROM sensor_samples s JOIN recordings r USING (recording_id)
    WHERE recorded_at IS NOT NULL AND len(list_distinct(r.channel_lengths)) <= 1 AND r.time_channel IS NOT NULL
),
long AS (
    UNPIVOT (SELECT unit, recorded_at - INTERVAL 3 HOUR AS t, Potencia, Paletas, Alabes, Pres_Abr_Pal, Pres_Cerr_Pal, Pres_Abr_Alab,
                    Pres_Cerr_Alab, Cont_Potencia, Consigna_Pal, Consigna_Pot, Consigna_Alab, Salto_Reg, Velocidad, Frecuencia, ModoPotCon, FaseDiv2 FROM rows)
    ON COLUMNS(* EXCLUDE (unit, t)) INTO NAME channel VALUE v
),
levels AS (SELECT unnest(['minute', 'hour', 'day']) AS level)
SELECT unit, level, CAST(date_trunc(level, t) AS TIMESTAMP) AS period_start, channel,
       count(*) AS n_values, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM long, levels WHERE isfinite(v) GROUP BY ALL
