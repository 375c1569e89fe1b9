WITH m AS (SELECT DISTINCT topic_name, part_no, msg_offset, try(decode(payload)) AS line, produced_at FROM feed_messages),
d AS (SELECT *, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM m WHERE line IS NOT NULL)
SELECT topic_name, part_no, msg_offset, line, produced_at FROM d
