-- The stored ledger as it is, plus a daily start/stop row for each unit-day
-- whose day file it does not name yet.
WITH fresh AS (
    WITH s AS (
        SELECT unit, recording_id, seq,
               recorded_at - INTERVAL 3 HOUR AS t,
               CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
               Frecuencia AS raw,
               CASE WHEN isnan(Frecuencia) THEN NULL ELSE Frecuencia END AS v
        FROM sensor_samples
        WHERE recorded_at IS NOT NULL
    ), w AS (
        SELECT *,
               lag(v) OVER (PARTITION BY unit, day ORDER BY t, recording_id, seq) AS prev,
               row_number() OVER (PARTITION BY unit, day ORDER BY t, recording_id, seq) AS rn,
               row_number() OVER (PARTITION BY unit, day ORDER BY t DESC, recording_id DESC, seq DESC) AS rn_desc
        FROM s
    ), d AS (
        SELECT unit, day,
               count(raw) AS n_present,
               count(*) FILTER (WHERE prev = 0 AND v > 0) AS starts,
               count(*) FILTER (WHERE prev > 0 AND v = 0) AS stops,
               max(CASE WHEN rn = 1 THEN CASE WHEN v > 0 THEN 1 ELSE 0 END END) AS first_on,
               max(CASE WHEN rn_desc = 1 THEN CASE WHEN v > 0 THEN 1 ELSE 0 END END) AS last_on
        FROM w GROUP BY unit, day
    )
    SELECT unit,
           day AS "Fecha",
           CAST(CASE WHEN n_present = 0 THEN 0 ELSE starts END AS BIGINT) AS "Arranques",
           CAST(CASE WHEN n_present = 0 THEN 0 ELSE stops END AS BIGINT) AS "Paradas",
           CAST(CASE WHEN n_present = 0 THEN 0 ELSE starts + stops END AS BIGINT) AS "Total",
           CASE WHEN n_present = 0 THEN 'Desconocido' WHEN first_on = 1 THEN 'Encendida' ELSE 'Apagada' END AS "Estado_Inicial",
           CASE WHEN n_present = 0 THEN 'Desconocido' WHEN last_on = 1 THEN 'Encendida' ELSE 'Apagada' END AS "Estado_Final",
           strftime(day, '%Y.%m.%d') || '-u' || unit || '.mat' AS "Archivo"
    FROM d
)
SELECT fecha AS "Fecha", arranques AS "Arranques", paradas AS "Paradas", total AS "Total",
       estado_inicial AS "Estado_Inicial", estado_final AS "Estado_Final", archivo AS "Archivo"
FROM ledger_entries
UNION ALL
SELECT "Fecha", "Arranques", "Paradas", "Total", "Estado_Inicial", "Estado_Final", "Archivo"
FROM fresh WHERE "Archivo" NOT IN (SELECT archivo FROM ledger_entries)
