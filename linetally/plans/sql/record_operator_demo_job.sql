WITH p AS (SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines),
lab AS (SELECT 'site:' || coalesce(f[2], 'null') || ' ' || 'level:' || coalesce(f[6], 'null') || ' ' AS label FROM p),
firsts AS (SELECT value, row_number() OVER (PARTITION BY f[2], f[6] ORDER BY file_name, line_no) AS r FROM p)
SELECT 'all' AS tag, value AS line FROM p
UNION ALL SELECT 'kept', value FROM p WHERE f[1] = 'north' AND f[4] = 'fail'
UNION ALL SELECT 'count', label || ' : ' || count(*) FROM lab GROUP BY label
UNION ALL SELECT 'first', value FROM firsts WHERE r = 1
