WITH p AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines),
c AS (SELECT f[3] AS kind, f[2] AS site, count(*) AS n FROM p GROUP BY f[3], f[2]),
r AS (SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY n DESC, site ASC NULLS LAST) AS INTEGER) AS rank_no, site, n FROM c)
SELECT kind, rank_no, site, n FROM r WHERE rank_no <= 3
