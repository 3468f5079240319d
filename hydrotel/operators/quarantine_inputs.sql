-- Recordings with unequal channel lengths, no time channel or no timed sample,
-- and CSV exports without a time column or without any line with a valid time.
WITH p AS (
    SELECT recording_id, max(CASE WHEN recorded_at IS NOT NULL THEN 1 ELSE 0 END) AS timed
    FROM sensor_samples GROUP BY 1
), r AS (
    SELECT 'recording' AS stage, CAST(r.recording_id AS VARCHAR) AS source,
           CASE WHEN len(list_distinct(r.channel_lengths)) > 1 THEN 'unequal_channel_lengths'
                WHEN r.time_channel IS NULL THEN 'no_time_channel'
                WHEN coalesce(p.timed, 0) = 0 THEN 'no_valid_time' END AS reason
    FROM recordings r LEFT JOIN p USING (recording_id)
), h AS (
    SELECT file_name, coalesce(list_position(list_transform(string_split(line, ';'), lambda x: lower(x)), 'time'), 0) AS time_pos
    FROM csv_export_lines WHERE line_no = 0
), c AS (
    SELECT h.file_name, h.time_pos,
           count(*) FILTER (WHERE h.time_pos > 0 AND l.line_no > 0
                            AND regexp_full_match(string_split(l.line, ';')[h.time_pos], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                            AND TRY_CAST(string_split(l.line, ';')[h.time_pos] AS TIMESTAMP) IS NOT NULL) AS n_valid
    FROM h JOIN csv_export_lines l USING (file_name) GROUP BY 1, 2
)
SELECT stage, source, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT 'csv', file_name, CASE WHEN time_pos = 0 THEN 'no time column in header' ELSE 'no parseable time' END
FROM c WHERE time_pos = 0 OR n_valid = 0
