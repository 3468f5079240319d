-- Decoded samples with a time and CSV export lines with a valid time, stacked by name.
WITH h AS (
    SELECT file_name, string_split(line, ';') AS header FROM csv_export_lines WHERE line_no = 0
), h2 AS (
    SELECT file_name, header, coalesce(list_position(list_transform(header, lambda x: lower(x)), 'time'), 0) AS time_pos FROM h
), d AS (
    SELECT l.file_name, l.line_no, string_split(l.line, ';') AS f, h2.header, h2.time_pos
    FROM csv_export_lines l JOIN h2 USING (file_name) WHERE l.line_no > 0
), t AS (
    SELECT *, CASE WHEN time_pos > 0 AND regexp_full_match(f[time_pos], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                   THEN TRY_CAST(f[time_pos] AS TIMESTAMP) END AS ts
    FROM d
)
SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day, recorded_at - INTERVAL 3 HOUR AS "Time",
       'tdms' AS source, CAST(recording_id AS VARCHAR) AS source_key, seq AS position,
       Potencia, Paletas, Alabes, Pres_Abr_Pal, Pres_Cerr_Pal, Pres_Abr_Alab, Pres_Cerr_Alab, Cont_Potencia,
       Consigna_Pal, Consigna_Pot, Consigna_Alab, Salto_Reg, Velocidad, Frecuencia, ModoPotCon, FaseDiv2
FROM sensor_samples WHERE recorded_at IS NOT NULL
UNION ALL
SELECT CASE WHEN regexp_matches(file_name, '^u[^/]*/') THEN regexp_extract(file_name, '^u([^/]*)/', 1) END,
       CAST(ts AS DATE), ts, 'csv', file_name, line_no,
       TRY_CAST(replace(f[list_position(header, 'Potencia')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Paletas')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Alabes')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Pres_Abr_Pal')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Pres_Cerr_Pal')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Pres_Abr_Alab')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Pres_Cerr_Alab')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Cont_Potencia')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Consigna_Pal')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Consigna_Pot')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Consigna_Alab')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Salto_Reg')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Velocidad')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'Frecuencia')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'ModoPotCon')], ',', '.') AS DOUBLE),
       TRY_CAST(replace(f[list_position(header, 'FaseDiv2')], ',', '.') AS DOUBLE)
FROM t WHERE ts IS NOT NULL
