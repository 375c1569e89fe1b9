WITH f AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines),
a AS (SELECT DISTINCT f[2] AS site, CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f[5] AS DATE) END AS day FROM f),
d AS (SELECT DISTINCT day FROM a WHERE site IS NOT NULL AND day IS NOT NULL)
SELECT x.day AS first_day, y.day AS last_day, count(DISTINCT site) AS n_sites
FROM d x JOIN d y ON x.day <= y.day JOIN a ON a.day BETWEEN x.day AND y.day AND site IS NOT NULL GROUP BY ALL
