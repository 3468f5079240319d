-- Exports whose header has no time field (ignoring case), or with no data line whose
-- time parses as yyyy-MM-dd HH:mm:ss.SSS.
WITH h AS (
    SELECT file_name, coalesce(list_position(list_transform(string_split(line, ';'), lambda x: lower(x)), 'time'), 0) AS time_pos
    FROM csv_export_lines WHERE line_no = 0
), c AS (
    SELECT h.file_name, h.time_pos,
           count(*) FILTER (WHERE h.time_pos > 0 AND l.line_no > 0
                            AND regexp_full_match(string_split(l.line, ';')[h.time_pos], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                            AND TRY_CAST(string_split(l.line, ';')[h.time_pos] AS TIMESTAMP) IS NOT NULL) AS n_valid
    FROM h JOIN csv_export_lines l USING (file_name) GROUP BY 1, 2
)
SELECT 'csv' AS stage, file_name AS source,
       CASE WHEN time_pos = 0 THEN 'no time column in header' ELSE 'no parseable time' END AS reason
FROM c WHERE time_pos = 0 OR n_valid = 0
