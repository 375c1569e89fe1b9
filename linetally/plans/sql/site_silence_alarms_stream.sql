WITH m AS (SELECT DISTINCT try(decode(msg_key)) AS site_key, produced_at FROM feed_messages),
g AS (SELECT *, lead(produced_at) OVER (PARTITION BY site_key ORDER BY produced_at) AS back_at FROM m WHERE site_key IS NOT NULL)
SELECT site_key, produced_at AS silent_since, produced_at + INTERVAL 24 HOURS AS alarm_at, back_at FROM g
WHERE (back_at IS NULL OR back_at >= produced_at + INTERVAL 24 HOURS) AND produced_at + INTERVAL 24 HOURS <= (SELECT max(produced_at) FROM m)
