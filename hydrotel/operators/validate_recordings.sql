-- Per recording: distinct samples and the first reason its samples may not be used.
WITH p AS (
    SELECT recording_id, seq, max(CASE WHEN recorded_at IS NOT NULL THEN 1 ELSE 0 END) AS timed
    FROM sensor_samples GROUP BY 1, 2
), c AS (
    SELECT recording_id, count(*) AS n, sum(timed) AS parsed FROM p GROUP BY 1
), r AS (
    SELECT r.recording_id, r.unit, coalesce(c.n, 0) AS n_samples,
           CASE WHEN len(list_distinct(r.channel_lengths)) > 1 THEN 'unequal_channel_lengths'
                WHEN r.time_channel IS NULL THEN 'no_time_channel'
                WHEN coalesce(c.parsed, 0) = 0 THEN 'no_valid_time' END AS reason
    FROM recordings r LEFT JOIN c USING (recording_id)
)
SELECT recording_id, unit, CAST(n_samples AS BIGINT) AS n_samples, reason IS NULL AS ok, reason FROM r
