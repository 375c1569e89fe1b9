WITH r AS (
  SELECT 'export' AS source, value AS line, loaded_at AS reported_at, line_no FROM record_lines
  UNION ALL
  SELECT 'feed', try(decode(payload)), produced_at, 0 FROM feed_messages
),
f AS (SELECT *, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM r),
e AS (
  SELECT f[2] AS site, f[3] AS kind, f[4] AS status, CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f[5] AS DATE) END AS day, reported_at, line_no, source FROM f
  UNION ALL
  SELECT site, kind, status, reading_day, version_at, 0, 'store' FROM store_rows WHERE NOT deleted
)
SELECT site, kind, status, day, reported_at, source FROM e
WHERE site IS NOT NULL AND kind IS NOT NULL AND status IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, kind ORDER BY day DESC, reported_at DESC, line_no DESC, status, source) = 1
