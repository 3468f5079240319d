-- The stored ledger under the ledger's column names, repeats kept.
SELECT fecha AS "Fecha", arranques AS "Arranques", paradas AS "Paradas", total AS "Total",
       estado_inicial AS "Estado_Inicial", estado_final AS "Estado_Final", archivo AS "Archivo"
FROM ledger_entries
