-- Per export, each of the 16 canonical channels absent from its header.
WITH h AS (SELECT file_name, string_split(line, ';') AS header FROM csv_export_lines WHERE line_no = 0)
SELECT file_name, unnest(list_filter(
    ['Potencia', 'Paletas', 'Alabes', 'Pres_Abr_Pal', 'Pres_Cerr_Pal', 'Pres_Abr_Alab', 'Pres_Cerr_Alab',
     'Cont_Potencia', 'Consigna_Pal', 'Consigna_Pot', 'Consigna_Alab', 'Salto_Reg', 'Velocidad', 'Frecuencia',
     'ModoPotCon', 'FaseDiv2'], lambda c: NOT list_contains(header, c))) AS channel
FROM h
