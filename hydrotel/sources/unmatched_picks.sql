-- Picks whose typed name, with surrounding white space removed, is no listed archive name.
SELECT pick_id, unit, typed_name FROM archive_picks
WHERE regexp_replace(typed_name, '^\s+|\s+$', '', 'g') NOT IN (SELECT archive_name FROM upload_archives)
