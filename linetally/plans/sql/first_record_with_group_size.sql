WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines),
r AS (SELECT f[2] AS site, f[3] AS kind, file_name, line_no, value,
  count(*) OVER (PARTITION BY f[2], f[3]) AS n, row_number() OVER (PARTITION BY f[2], f[3] ORDER BY file_name, line_no) AS r FROM p)
SELECT site, kind, n, file_name, line_no, value FROM r WHERE r = 1
