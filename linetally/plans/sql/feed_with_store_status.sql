WITH m AS (SELECT DISTINCT topic_name, part_no, msg_offset, try(decode(payload)) AS line, produced_at FROM feed_messages),
f AS (SELECT *, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM m WHERE line IS NOT NULL),
s AS (SELECT site, kind, version_at, min(status) AS status FROM store_rows WHERE NOT deleted AND version_at IS NOT NULL GROUP BY ALL)
SELECT topic_name, part_no, msg_offset, f[2] AS site, f[3] AS kind, f[4] AS status, s.version_at AS store_version_at, s.status AS store_status
FROM f ASOF LEFT JOIN s ON f.f[2] = s.site AND f.f[3] = s.kind AND f.produced_at >= s.version_at
