-- Per unit: archives at name positions 2 to 4, when the unit has at least 4.
WITH a AS (SELECT DISTINCT unit, archive_id, archive_name FROM upload_archives),
     n AS (
        SELECT *, row_number() OVER (PARTITION BY unit ORDER BY archive_name, archive_id) AS position,
               count(*) OVER (PARTITION BY unit) AS cnt
        FROM a)
SELECT unit, position, archive_id, archive_name FROM n
WHERE 2 <= 4 AND 4 <= cnt AND position BETWEEN 2 AND 4
