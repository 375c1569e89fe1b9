WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines),
lab AS (SELECT 'kind:' || coalesce(f[3], 'null') || ' ' || 'note:' || coalesce(f[7], 'null') || ' ' AS label FROM p)
SELECT label, count(*) AS n FROM lab GROUP BY label
