-- Per unit: archives named after the latest non-null cursor (ties: larger name).
WITH c AS (
    SELECT unit, arg_max(archive_name, (updated_at, archive_name)) AS cursor
    FROM unit_cursors WHERE archive_name IS NOT NULL GROUP BY unit
), a AS (SELECT DISTINCT unit, archive_id, archive_name FROM upload_archives)
SELECT a.unit, a.archive_id, a.archive_name
FROM a LEFT JOIN c USING (unit)
WHERE c.cursor IS NULL OR a.archive_name > c.cursor
