WITH listed AS (SELECT DISTINCT archive_id, unit, archive_name, uploaded_at FROM upload_archives),
timed AS (
    SELECT DISTINCT recording_id, seq, unit, CAST(recorded_at - INTERVAL 3 HOUR AS DATE) AS day
    FROM sensor_samples WHERE recorded_at IS NOT NULL
),
checked AS (
    SELECT recording_id, archive_id,
           len(list_distinct(channel_lengths)) <= 1 AND time_channel IS NOT NULL
           AND recording_id IN (SELECT recording_id FROM timed) AS ok
    FROM recordings
),
used AS (SELECT c.archive_id, t.* FROM timed t JOIN checked c USING (recording_id) WHERE c.ok),
days AS (SELECT DISTINCT archive_id, strftime(day, '%Y.%m.%d') || '-u' || unit AS stem FROM used),
outcome AS (
    SELECT d.archive_id, count(*) AS n_days,
           list_sort(list(d.stem || '.mat') FILTER (NOT EXISTS (SELECT 1 FROM ledger_entries l WHERE l.archivo = d.stem || '.mat'))) AS missing_ledger,
           list_sort(list(d.stem || '.xlsx') FILTER (r.report_name IS NULL)) AS missing_reports,
           list_sort(list(d.stem || '.xlsx') FILTER (r.written_at < a.uploaded_at)) AS stale_reports
    FROM days d JOIN listed a USING (archive_id) LEFT JOIN report_files r ON r.report_name = d.stem || '.xlsx'
    GROUP BY d.archive_id
)
SELECT a.archive_id, a.unit, a.archive_name,
       (SELECT count(*) FROM checked c WHERE c.archive_id = a.archive_id) AS n_recordings,
       (SELECT count(*) FROM checked c WHERE c.archive_id = a.archive_id AND NOT c.ok) AS n_rejected,
       (SELECT count(*) FROM used u WHERE u.archive_id = a.archive_id) AS n_samples,
       coalesce(o.n_days, 0) AS n_days,
       coalesce(o.missing_ledger, []) AS missing_ledger,
       coalesce(o.missing_reports, []) AS missing_reports,
       coalesce(o.stale_reports, []) AS stale_reports
FROM listed a LEFT JOIN outcome o USING (archive_id)
