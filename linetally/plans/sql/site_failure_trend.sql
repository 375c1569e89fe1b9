WITH l AS (SELECT DISTINCT file_name, line_no, value FROM record_lines),
f AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM l),
d AS (SELECT f[2] AS site, f[4] AS status, CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f[5] AS DATE) END AS day FROM f),
c AS (SELECT site, day, count(*) AS n_lines, count(*) FILTER (WHERE status = 'fail') AS n_failed FROM d WHERE day IS NOT NULL GROUP BY ALL)
SELECT site, day, n_lines, n_failed, sum(n_failed) OVER w / sum(n_lines) OVER w AS failed_share_7d FROM c
WINDOW w AS (PARTITION BY site ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
