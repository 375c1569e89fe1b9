WITH m AS (SELECT DISTINCT topic_name, part_no, msg_offset, try(decode(payload)) AS line, produced_at FROM feed_messages),
r AS (
  SELECT 'feed' AS source, topic_name, part_no, msg_offset, NULL AS file_name, NULL AS line_no, line, produced_at AS seen_at FROM m WHERE line IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'export', NULL, NULL, NULL, file_name, line_no, value, loaded_at FROM record_lines WHERE value IS NOT NULL
),
f AS (SELECT *, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM r),
k AS (SELECT source, f[2] AS site, f[3] AS kind, f[4] AS status, f[5] AS day, min(seen_at) AS seen_at FROM f GROUP BY ALL)
SELECT f.source, topic_name, part_no, msg_offset, file_name, line_no, k.seen_at AS confirmed_at
FROM f LEFT JOIN k ON k.source <> f.source AND k.site = f.f[2] AND k.kind = f.f[3] AND k.status = f.f[4] AND k.day = f.f[5]
