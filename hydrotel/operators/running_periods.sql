-- Neighbours are compared over each unit's whole series; a period begins wherever a
-- running row does not follow another one within a second.
WITH rows AS (
    SELECT DISTINCT unit, recording_id, seq, recorded_at - INTERVAL 3 HOUR AS t, Frecuencia AS f,
           CASE WHEN isfinite(Potencia) THEN Potencia END AS p
    FROM sensor_samples JOIN recordings r USING (recording_id, unit)
    WHERE recorded_at IS NOT NULL AND NOT isnan(Frecuencia) AND Frecuencia >= 0
      AND len(list_distinct(r.channel_lengths)) <= 1 AND r.time_channel IS NOT NULL
),
near AS (
    SELECT *, lag(f) OVER w AS pf, epoch_us(t) - epoch_us(lag(t) OVER w) <= 1000000 AS pnear,
           lead(f) OVER w AS nf, epoch_us(lead(t) OVER w) - epoch_us(t) AS ahead
    FROM rows WINDOW w AS (PARTITION BY unit ORDER BY t, recording_id, seq)
),
numbered AS (
    SELECT *, sum(CASE WHEN pf > 0 AND pnear THEN 0 ELSE 1 END) OVER (PARTITION BY unit ORDER BY t, recording_id, seq ROWS UNBOUNDED PRECEDING) AS period
    FROM near WHERE f > 0
)
SELECT unit, arg_min(recording_id, (t, recording_id, seq)) AS recording_id, arg_min(seq, (t, recording_id, seq)) AS seq,
       min(t) AS first_time, max(t) AS last_time, count(*) AS n_samples,
       bool_or(coalesce(pf = 0 AND pnear, false)) AS started,
       bool_or(coalesce(nf = 0 AND ahead <= 1000000, false)) AS stopped,
       coalesce(sum(CASE WHEN nf > 0 AND ahead <= 1000000 THEN p * ahead / 3.6e9 END), 0.0) AS energy_mwh, max(p) AS peak_mw
FROM numbered GROUP BY unit, period
