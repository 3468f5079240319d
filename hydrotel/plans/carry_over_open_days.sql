-- Two runs split by upload time (run 1 before 2024-03-16): each unit-day's state
-- after run 1 and after both runs, open or complete at 23:59:59, and its rows.
WITH a AS (
    SELECT DISTINCT archive_id, uploaded_at FROM upload_archives
), s AS (
    SELECT x.unit, CAST(x.recorded_at - INTERVAL 3 HOUR AS DATE) AS day, x.recorded_at - INTERVAL 3 HOUR AS t,
           coalesce(a.uploaded_at < TIMESTAMP '2024-03-16 00:00:00', false) AS early
    FROM sensor_samples x
    LEFT JOIN recordings r USING (recording_id)
    LEFT JOIN a ON a.archive_id = r.archive_id
    WHERE x.recorded_at IS NOT NULL
), d AS (
    SELECT unit, day, count(*) AS n_rows,
           max(t) FILTER (WHERE early) AS last1, max(t) AS last2
    FROM s GROUP BY unit, day
)
SELECT unit, day,
       CASE WHEN last1 IS NULL THEN NULL WHEN strftime(last1, '%H:%M:%S') >= '23:59:59' THEN 'complete' ELSE 'open' END AS after_run1,
       CASE WHEN strftime(last2, '%H:%M:%S') >= '23:59:59' THEN 'complete' ELSE 'open' END AS after_run2,
       CAST(n_rows AS BIGINT) AS n_rows
FROM d
