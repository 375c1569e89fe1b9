WITH f AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines),
p AS (SELECT f[2] AS site, f[3] AS kind, f[4] AS status FROM f)
SELECT site, kind, status, grouping(site) = 0 AS by_site, grouping(kind) = 0 AS by_kind, grouping(status) = 0 AS by_status, count(*) AS n
FROM p GROUP BY CUBE (site, kind, status) HAVING count(*) > 0
