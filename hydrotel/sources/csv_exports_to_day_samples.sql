-- Export lines with a valid time, channels looked up by header name, numbers
-- with either decimal mark, and the non-canonical columns as (name, value).
WITH k AS (
    SELECT ['Potencia', 'Paletas', 'Alabes', 'Pres_Abr_Pal', 'Pres_Cerr_Pal', 'Pres_Abr_Alab',
            'Pres_Cerr_Alab', 'Cont_Potencia', 'Consigna_Pal', 'Consigna_Pot', 'Consigna_Alab',
            'Salto_Reg', 'Velocidad', 'Frecuencia', 'ModoPotCon', 'FaseDiv2'] AS canon
), h AS (
    SELECT file_name, string_split(line, ';') AS header FROM csv_export_lines WHERE line_no = 0
), h2 AS (
    SELECT h.*, coalesce(list_position(list_transform(header, lambda x: lower(x)), 'time'), 0) AS time_pos,
           list_filter(range(1, len(header) + 1),
                       lambda i: i <> coalesce(list_position(list_transform(header, lambda x: lower(x)), 'time'), 0)
                                 AND NOT list_contains(canon, header[i])) AS extra_pos
    FROM h, k
), d AS (
    SELECT l.file_name, l.line_no, string_split(l.line, ';') AS f, h2.header, h2.time_pos, h2.extra_pos
    FROM csv_export_lines l JOIN h2 USING (file_name) WHERE l.line_no > 0
), t AS (
    SELECT *, CASE WHEN time_pos > 0 AND regexp_full_match(f[time_pos], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                   THEN TRY_CAST(f[time_pos] AS TIMESTAMP) END AS ts
    FROM d
)
SELECT file_name, line_no,
       CASE WHEN regexp_matches(file_name, '^u[^/]*/') THEN regexp_extract(file_name, '^u([^/]*)/', 1) END AS unit,
       CAST(ts AS DATE) AS day, ts AS "Time",
       TRY_CAST(replace(f[list_position(header, 'Potencia')], ',', '.') AS DOUBLE) AS Potencia,
       TRY_CAST(replace(f[list_position(header, 'Paletas')], ',', '.') AS DOUBLE) AS Paletas,
       TRY_CAST(replace(f[list_position(header, 'Alabes')], ',', '.') AS DOUBLE) AS Alabes,
       TRY_CAST(replace(f[list_position(header, 'Pres_Abr_Pal')], ',', '.') AS DOUBLE) AS Pres_Abr_Pal,
       TRY_CAST(replace(f[list_position(header, 'Pres_Cerr_Pal')], ',', '.') AS DOUBLE) AS Pres_Cerr_Pal,
       TRY_CAST(replace(f[list_position(header, 'Pres_Abr_Alab')], ',', '.') AS DOUBLE) AS Pres_Abr_Alab,
       TRY_CAST(replace(f[list_position(header, 'Pres_Cerr_Alab')], ',', '.') AS DOUBLE) AS Pres_Cerr_Alab,
       TRY_CAST(replace(f[list_position(header, 'Cont_Potencia')], ',', '.') AS DOUBLE) AS Cont_Potencia,
       TRY_CAST(replace(f[list_position(header, 'Consigna_Pal')], ',', '.') AS DOUBLE) AS Consigna_Pal,
       TRY_CAST(replace(f[list_position(header, 'Consigna_Pot')], ',', '.') AS DOUBLE) AS Consigna_Pot,
       TRY_CAST(replace(f[list_position(header, 'Consigna_Alab')], ',', '.') AS DOUBLE) AS Consigna_Alab,
       TRY_CAST(replace(f[list_position(header, 'Salto_Reg')], ',', '.') AS DOUBLE) AS Salto_Reg,
       TRY_CAST(replace(f[list_position(header, 'Velocidad')], ',', '.') AS DOUBLE) AS Velocidad,
       TRY_CAST(replace(f[list_position(header, 'Frecuencia')], ',', '.') AS DOUBLE) AS Frecuencia,
       TRY_CAST(replace(f[list_position(header, 'ModoPotCon')], ',', '.') AS DOUBLE) AS ModoPotCon,
       TRY_CAST(replace(f[list_position(header, 'FaseDiv2')], ',', '.') AS DOUBLE) AS FaseDiv2,
       CASE WHEN len(extra_pos) > 0 THEN
           list_transform(extra_pos, lambda i: {'name': header[i], 'value': TRY_CAST(replace(f[i], ',', '.') AS DOUBLE)})
       END AS extra
FROM t WHERE ts IS NOT NULL
