WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines)
SELECT file_name, line_no, value,
  CASE WHEN value IS NULL THEN 'null_line' WHEN len(f) < 7 THEN 'short' END AS reason FROM p
