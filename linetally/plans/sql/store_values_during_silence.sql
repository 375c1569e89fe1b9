WITH m AS (SELECT DISTINCT try(decode(msg_key)) AS site, produced_at AS silent_from FROM feed_messages),
g AS (SELECT *, lead(silent_from) OVER (PARTITION BY site ORDER BY silent_from) AS silent_to FROM m WHERE site IS NOT NULL),
v AS (SELECT row_key, version_at, bool_or(deleted) AS deleted FROM store_rows GROUP BY ALL),
w AS (SELECT *, lead(version_at) OVER (PARTITION BY row_key ORDER BY version_at) AS until FROM v)
SELECT site, silent_from, silent_to, row_key, version_at
FROM g JOIN w ON site = split_part(row_key, '|', 1) AND version_at < silent_to AND (until IS NULL OR until > silent_from)
WHERE silent_to >= silent_from + INTERVAL 24 HOURS AND NOT deleted
