-- Per export file: time column, canonical channels missing from the header,
-- other non-time header fields, data lines and data lines with a valid time.
WITH k AS (
    SELECT ['Potencia', 'Paletas', 'Alabes', 'Pres_Abr_Pal', 'Pres_Cerr_Pal', 'Pres_Abr_Alab',
            'Pres_Cerr_Alab', 'Cont_Potencia', 'Consigna_Pal', 'Consigna_Pot', 'Consigna_Alab',
            'Salto_Reg', 'Velocidad', 'Frecuencia', 'ModoPotCon', 'FaseDiv2'] AS canon
), h AS (
    SELECT file_name, string_split(line, ';') AS header FROM csv_export_lines WHERE line_no = 0
), h2 AS (
    SELECT file_name, header, canon,
           coalesce(list_position(list_transform(header, lambda x: lower(x)), 'time'), 0) AS time_pos
    FROM h, k
), c AS (
    SELECT l.file_name, count(*) AS n_lines,
           count(*) FILTER (WHERE h2.time_pos > 0 AND regexp_full_match(string_split(l.line, ';')[h2.time_pos],
                                   '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                            AND TRY_CAST(string_split(l.line, ';')[h2.time_pos] AS TIMESTAMP) IS NOT NULL) AS n_valid_time
    FROM csv_export_lines l JOIN h2 USING (file_name) WHERE l.line_no > 0 GROUP BY 1
)
SELECT h2.file_name,
       CASE WHEN time_pos > 0 THEN header[time_pos] END AS time_column,
       list_filter(canon, lambda x: NOT list_contains(header, x)) AS missing,
       list_transform(list_filter(range(1, len(header) + 1), lambda i: i <> time_pos AND NOT list_contains(canon, header[i])),
                      lambda i: header[i]) AS extras,
       CAST(coalesce(c.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(c.n_valid_time, 0) AS BIGINT) AS n_valid_time
FROM h2 LEFT JOIN c USING (file_name)
