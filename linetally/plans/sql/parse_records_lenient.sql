WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines)
SELECT file_name, line_no, f[1] AS region, f[2] AS site, f[3] AS kind, f[4] AS status, f[5] AS day, f[6] AS level, f[7] AS note FROM p
