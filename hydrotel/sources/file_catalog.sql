-- Each listed archive once, names ending in .zip in any case.
SELECT DISTINCT unit, archive_id, archive_name AS name, size_bytes AS length
FROM upload_archives WHERE lower(archive_name) LIKE '%.zip'
