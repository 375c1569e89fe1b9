WITH r AS (SELECT *, row_number() OVER (PARTITION BY row_key, version_at <= TIMESTAMP '2026-02-01' ORDER BY version_at DESC, deleted DESC, region DESC NULLS LAST, site DESC NULLS LAST, kind DESC NULLS LAST, status DESC NULLS LAST, reading_day DESC NULLS LAST, level DESC NULLS LAST, note DESC NULLS LAST) AS r FROM store_rows WHERE version_at <= TIMESTAMP '2026-03-01'),
o AS (SELECT * FROM r WHERE r = 1 AND version_at <= TIMESTAMP '2026-02-01'),
n AS (SELECT * FROM r WHERE r = 1 AND version_at > TIMESTAMP '2026-02-01'),
c AS (SELECT n.*, CASE WHEN o.row_key IS NOT NULL AND NOT o.deleted THEN CASE WHEN n.deleted THEN 'removed' ELSE 'changed' END WHEN NOT n.deleted THEN 'added' END AS change FROM n LEFT JOIN o ON n.row_key = o.row_key)
SELECT row_key, change, version_at, CASE WHEN NOT deleted THEN region END AS region, CASE WHEN NOT deleted THEN site END AS site, CASE WHEN NOT deleted THEN kind END AS kind, CASE WHEN NOT deleted THEN status END AS status, CASE WHEN NOT deleted THEN reading_day END AS reading_day, CASE WHEN NOT deleted THEN level END AS level, CASE WHEN NOT deleted THEN note END AS note
FROM c WHERE change IS NOT NULL
