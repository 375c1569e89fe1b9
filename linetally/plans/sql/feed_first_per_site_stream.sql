WITH k AS (SELECT DISTINCT decode(msg_key) AS site_key, topic_name, part_no, msg_offset, produced_at FROM feed_messages WHERE msg_key IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY site_key ORDER BY produced_at, topic_name, part_no, msg_offset) AS r FROM k)
SELECT site_key, topic_name, part_no, msg_offset, produced_at FROM r WHERE r = 1
