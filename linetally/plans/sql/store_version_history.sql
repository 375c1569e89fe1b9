WITH v AS (SELECT DISTINCT row_key, region, site, kind, status, reading_day, level, note, deleted, version_at FROM store_rows),
t AS (SELECT row_key, version_at, lead(version_at) OVER (PARTITION BY row_key ORDER BY version_at) AS valid_to FROM (SELECT DISTINCT row_key, version_at FROM v))
SELECT v.row_key, region, site, kind, status, reading_day, level, note, deleted, v.version_at AS valid_from, valid_to
FROM v JOIN t ON v.row_key IS NOT DISTINCT FROM t.row_key AND v.version_at IS NOT DISTINCT FROM t.version_at
