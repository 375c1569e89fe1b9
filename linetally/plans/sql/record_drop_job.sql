WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines)
SELECT file_name, line_no, value FROM p
WHERE NOT (f[4] IS NOT DISTINCT FROM 'fail' AND f[3] IS NOT DISTINCT FROM 'pump')
