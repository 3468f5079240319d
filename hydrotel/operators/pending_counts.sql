-- Unit-days with samples whose day-matrix file is not named in the ledger.
SELECT DISTINCT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
       strftime(CAST(recorded_at - INTERVAL 3 HOUR AS DATE), '%Y.%m.%d') || '-u' || unit || '.mat' AS "Archivo"
FROM sensor_samples
WHERE recorded_at IS NOT NULL
  AND strftime(CAST(recorded_at - INTERVAL 3 HOUR AS DATE), '%Y.%m.%d') || '-u' || unit || '.mat'
      NOT IN (SELECT archivo FROM ledger_entries)
