WITH m AS (SELECT DISTINCT topic_name, part_no, msg_offset, payload IS NULL AS tomb, try(decode(payload)) AS line FROM feed_messages)
SELECT topic_name, part_no, msg_offset,
  CASE WHEN tomb THEN 'tombstone' WHEN line IS NULL THEN 'bad_utf8' WHEN len(CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) < 7 THEN 'short' END AS reason FROM m
