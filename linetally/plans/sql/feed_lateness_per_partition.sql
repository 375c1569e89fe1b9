WITH m AS (SELECT DISTINCT topic_name, part_no, msg_offset, produced_at FROM feed_messages),
b AS (SELECT *, max(produced_at) OVER (PARTITION BY topic_name, part_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM m),
l AS (SELECT *, greatest(coalesce(epoch_us(newest) - epoch_us(produced_at), 0), 0) AS late FROM b)
SELECT topic_name, part_no, count(*) AS n_messages, count(*) FILTER (WHERE late > 0) AS n_late, max(late) AS max_late_us FROM l GROUP BY ALL
