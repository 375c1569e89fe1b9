WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines)
SELECT file_name, line_no, 'site:' || coalesce(f[2], 'null') || ' ' || 'status:' || coalesce(f[4], 'null') || ' ' AS key_label FROM p
