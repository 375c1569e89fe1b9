WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines)
SELECT CAST(len(f) AS INTEGER) AS n_fields, count(*) AS n FROM p GROUP BY len(f)
