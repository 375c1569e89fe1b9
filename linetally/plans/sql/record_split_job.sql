WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines)
SELECT file_name, line_no, value, (f[2] IS NOT DISTINCT FROM 's0042' AND f[4] IS NOT DISTINCT FROM 'warn') AS matched FROM p
