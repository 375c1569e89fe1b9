WITH m AS (SELECT DISTINCT topic_name, part_no, msg_offset, try(decode(msg_key)) AS site_key, produced_at FROM feed_messages),
g AS (SELECT *, CASE WHEN produced_at - lag(produced_at) OVER w >= INTERVAL 24 HOURS THEN 1 ELSE 0 END AS parted FROM m WHERE site_key IS NOT NULL WINDOW w AS (PARTITION BY site_key ORDER BY produced_at)),
p AS (SELECT *, sum(parted) OVER (PARTITION BY site_key ORDER BY produced_at) AS period FROM g)
SELECT site_key, min(produced_at) AS first_at, max(produced_at) AS last_at, count(*) AS n FROM p GROUP BY site_key, period
