-- Per unit-day: samples, samples with Frecuencia above 0 (NaN is not), operating
-- hours and energy at 10 samples a second, and the largest finite power.
WITH s AS (
    SELECT unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day,
           CASE WHEN isnan(Frecuencia) THEN NULL ELSE Frecuencia END > 0 AS running,
           CASE WHEN isnan(Potencia) THEN NULL ELSE Potencia END AS power
    FROM sensor_samples WHERE recorded_at IS NOT NULL
)
SELECT unit, day,
       count(*) AS n_samples,
       count(*) FILTER (WHERE running) AS n_running,
       count(*) FILTER (WHERE running) * (1.0 / 10.0 / 3600.0) AS operating_hours,
       coalesce(sum(power) FILTER (WHERE running), 0.0) * (1.0 / 10.0 / 3600.0) AS energy_mwh,
       max(power) AS max_power
FROM s GROUP BY unit, day
