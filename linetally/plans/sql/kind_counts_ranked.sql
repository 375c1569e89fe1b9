WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines),
c AS (SELECT f[3] AS kind, count(*) AS n FROM p GROUP BY f[3])
SELECT kind, n, CAST(row_number() OVER (ORDER BY n DESC, kind ASC NULLS LAST) AS INTEGER) AS rank_no FROM c
