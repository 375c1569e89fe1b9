WITH e AS (SELECT DISTINCT file_name, line_no, value FROM record_lines WHERE value IS NOT NULL),
m AS (SELECT DISTINCT topic_name, part_no, msg_offset, try(decode(payload)) AS line FROM feed_messages),
u AS (SELECT value AS line, 1 AS e, 0 AS m FROM e UNION ALL SELECT line, 0, 1 FROM m WHERE line IS NOT NULL),
f AS (SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f, e, m FROM u)
SELECT f[2] AS site, f[5] AS day, CAST(sum(e) AS BIGINT) AS n_exported, CAST(sum(m) AS BIGINT) AS n_messages FROM f GROUP BY f[2], f[5]
