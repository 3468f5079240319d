-- Per stage: inputs, failed inputs and their names sorted as text.
WITH p AS (
    SELECT recording_id, max(CASE WHEN recorded_at IS NOT NULL THEN 1 ELSE 0 END) AS timed
    FROM sensor_samples GROUP BY 1
), r AS (
    SELECT CAST(r.recording_id AS VARCHAR) AS source,
           len(list_distinct(r.channel_lengths)) > 1 OR r.time_channel IS NULL OR coalesce(p.timed, 0) = 0 AS bad
    FROM recordings r LEFT JOIN p USING (recording_id)
), h AS (
    SELECT file_name, coalesce(list_position(list_transform(string_split(line, ';'), lambda x: lower(x)), 'time'), 0) AS time_pos
    FROM csv_export_lines WHERE line_no = 0
), c AS (
    SELECT h.file_name AS source,
           h.time_pos = 0 OR count(*) FILTER (WHERE h.time_pos > 0 AND l.line_no > 0
                            AND regexp_full_match(string_split(l.line, ';')[h.time_pos], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                            AND TRY_CAST(string_split(l.line, ';')[h.time_pos] AS TIMESTAMP) IS NOT NULL) = 0 AS bad
    FROM h JOIN csv_export_lines l USING (file_name) GROUP BY h.file_name, h.time_pos
)
SELECT 'recording' AS stage, count(*) AS n_inputs, count(*) FILTER (WHERE bad) AS n_failed,
       coalesce(list_sort(list(source) FILTER (WHERE bad)), []::VARCHAR[]) AS failed
FROM r
UNION ALL
SELECT 'csv', count(*), count(*) FILTER (WHERE bad), coalesce(list_sort(list(source) FILTER (WHERE bad)), []::VARCHAR[])
FROM c
