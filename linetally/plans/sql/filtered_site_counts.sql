WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines)
SELECT f[2] AS site, count(*) AS n FROM p WHERE f[4] = 'fail' GROUP BY f[2]
