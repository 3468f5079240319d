-- Date before the first '-' (year.month.day) and unit between '-u' and the last '.'.
WITH n AS (
    SELECT archivo AS name FROM ledger_entries UNION SELECT report_name FROM report_files
), p AS (
    SELECT name, regexp_extract(split_part(name, '-', 1), '^(\d{4})\.(\d{1,2})\.(\d{1,2})$', ['y', 'm', 'd']) AS ymd
    FROM n
), d AS (
    SELECT name,
           CASE WHEN ymd.y <> '' THEN CAST(try_strptime(ymd.y || '-' || lpad(ymd.m, 2, '0') || '-' || lpad(ymd.d, 2, '0'), '%Y-%m-%d') AS DATE) END AS day
    FROM p
)
SELECT name, day,
       CASE WHEN regexp_matches(name, '-u.*\.[^.]*$') THEN regexp_extract(name, '-u(.*)\.[^.]*$', 1) END AS unit,
       day IS NOT NULL AS ok
FROM d
