-- Per recording: Time, then the canonical channels present in canonical order,
-- then the other channels except the time channel in file order; and the
-- canonical channels absent.
WITH k AS (
    SELECT ['Potencia', 'Paletas', 'Alabes', 'Pres_Abr_Pal', 'Pres_Cerr_Pal', 'Pres_Abr_Alab',
            'Pres_Cerr_Alab', 'Cont_Potencia', 'Consigna_Pal', 'Consigna_Pot', 'Consigna_Alab',
            'Salto_Reg', 'Velocidad', 'Frecuencia', 'ModoPotCon', 'FaseDiv2'] AS canon
)
SELECT recording_id,
       list_concat(
           CASE WHEN time_channel IS NOT NULL THEN ['Time'] ELSE []::VARCHAR[] END,
           list_filter(canon, lambda c: list_contains(channel_names, c)),
           list_filter(channel_names, lambda c: NOT list_contains(canon, c) AND c IS DISTINCT FROM time_channel)
       ) AS columns,
       list_filter(canon, lambda c: NOT list_contains(channel_names, c)) AS missing
FROM recordings, k
