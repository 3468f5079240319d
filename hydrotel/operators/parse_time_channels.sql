-- Per recording: the time channel as written, accepted when 'time' or 'date...'
-- in any case, and how many distinct samples have or lack a recorder time.
WITH p AS (
    SELECT recording_id, seq, max(CASE WHEN recorded_at IS NOT NULL THEN 1 ELSE 0 END) AS timed
    FROM sensor_samples GROUP BY 1, 2
), c AS (
    SELECT recording_id, sum(timed) AS parsed, count(*) - sum(timed) AS unparsed FROM p GROUP BY 1
)
SELECT r.recording_id, r.time_channel AS source_name,
       coalesce(lower(r.time_channel) = 'time' OR starts_with(lower(r.time_channel), 'date'), false) AS accepted,
       CAST(coalesce(c.parsed, 0) AS BIGINT) AS parsed, CAST(coalesce(c.unparsed, 0) AS BIGINT) AS unparsed
FROM recordings r LEFT JOIN c USING (recording_id)
