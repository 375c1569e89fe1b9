WITH v AS (SELECT row_key, version_at, bool_or(deleted) AS deleted, min(status) AS status FROM store_rows GROUP BY ALL),
w AS (SELECT *, coalesce(lead(version_at) OVER (PARTITION BY row_key ORDER BY version_at), (SELECT max(version_at) FROM store_rows)) AS until FROM v)
SELECT split_part(row_key, '|', 1) AS site, status, sum(epoch_us(until) - epoch_us(version_at)) / 3600000000 AS hours
FROM w WHERE NOT deleted AND until > version_at GROUP BY ALL
