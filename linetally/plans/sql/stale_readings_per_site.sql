WITH p AS (SELECT loaded_at, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines),
l AS (SELECT f[2] AS site, datediff('day', CAST(CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[5], '%Y-%m-%d') END AS DATE), CAST(loaded_at AS DATE)) AS lag FROM p)
SELECT site, count(*) AS n, count(*) FILTER (WHERE lag > 7) AS n_stale, CAST(max(lag) AS INTEGER) AS max_lag_days FROM l GROUP BY site
