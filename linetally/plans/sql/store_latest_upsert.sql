WITH r AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY version_at DESC, deleted DESC, region DESC NULLS LAST, site DESC NULLS LAST, kind DESC NULLS LAST, status DESC NULLS LAST, reading_day DESC NULLS LAST, level DESC NULLS LAST, note DESC NULLS LAST) AS r FROM store_rows),
cur AS (SELECT row_key, region, site, kind, status, reading_day, level, note, version_at FROM r WHERE r = 1 AND NOT deleted)
SELECT row_key, region, site, kind, status, reading_day, level, note, version_at FROM cur
