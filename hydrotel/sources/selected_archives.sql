-- Archives whose name equals a pick's typed name without surrounding white space.
WITH a AS (SELECT DISTINCT unit, archive_id, archive_name FROM upload_archives),
     p AS (SELECT pick_id, regexp_replace(typed_name, '^\s+|\s+$', '', 'g') AS name FROM archive_picks)
SELECT a.unit, a.archive_id, a.archive_name, count(*) AS n_picks
FROM a JOIN p ON p.name = a.archive_name
GROUP BY ALL
