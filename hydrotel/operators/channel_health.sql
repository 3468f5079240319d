WITH rows AS (
    SELECT DISTINCT ON (recording_id, seq) *, recorded_at - INTERVAL 3 HOUR AS t, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day
    FROM sensor_samples WHERE recorded_at IS NOT NULL
),
days AS (SELECT unit, day, count(*) AS n FROM rows GROUP BY ALL),
long AS (
    UNPIVOT (SELECT unit, day, t, recording_id, seq, Potencia, Paletas, Alabes, Pres_Abr_Pal, Pres_Cerr_Pal, Pres_Abr_Alab, Pres_Cerr_Alab,
                    Cont_Potencia, Consigna_Pal, Consigna_Pot, Consigna_Alab, Salto_Reg, Velocidad, Frecuencia, ModoPotCon, FaseDiv2 FROM rows)
    ON COLUMNS(* EXCLUDE (unit, day, t, recording_id, seq)) INTO NAME channel VALUE v
),
present AS (
    SELECT *, v IS DISTINCT FROM lag(v) OVER (PARTITION BY recording_id, day, channel ORDER BY seq) AS changed
    FROM long WHERE NOT isnan(v)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY recording_id, day, channel ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stretch FROM present
),
stretches AS (
    SELECT unit, day, channel, count(*) AS length, arg_min(t, seq) AS start, min(v) AS v FROM numbered
    GROUP BY unit, day, channel, recording_id, stretch
),
channels AS (
    SELECT unit, day, channel, sum(length) AS n, min(v) AS min_value, max(v) AS max_value,
           max(length) AS flat, arg_min(start, (-length, start)) AS flat_from FROM stretches GROUP BY ALL
),
names AS (SELECT unnest(['Potencia', 'Paletas', 'Alabes', 'Pres_Abr_Pal', 'Pres_Cerr_Pal', 'Pres_Abr_Alab', 'Pres_Cerr_Alab', 'Cont_Potencia',
    'Consigna_Pal', 'Consigna_Pot', 'Consigna_Alab', 'Salto_Reg', 'Velocidad', 'Frecuencia', 'ModoPotCon', 'FaseDiv2']) AS channel)
SELECT d.unit, d.day, n.channel, d.n AS n_samples, CAST(d.n - coalesce(c.n, 0) AS BIGINT) AS n_missing,
       c.min_value, c.max_value, coalesce(c.flat, 0) AS flat_samples, c.flat_from
FROM days d CROSS JOIN names n LEFT JOIN channels c ON c.unit = d.unit AND c.day = d.day AND c.channel = n.channel
