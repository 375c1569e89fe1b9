WITH l AS (SELECT DISTINCT file_name, line_no, replace(regexp_replace(value, '^﻿', ''), '，', ',') AS value FROM record_lines),
p AS (SELECT file_name, line_no, string_split(value, ',') AS p FROM l),
f AS (SELECT file_name, line_no, list_transform(list_append(p[1:6], array_to_string(p[7:], ',')), lambda x: trim(x, chr(32) || chr(9) || chr(13))) AS f FROM p WHERE len(p) > 6),
t AS (SELECT file_name, line_no, list_transform(f[1:4], lambda x: translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS c, f FROM f)
SELECT file_name, line_no, c[1] AS region, c[2] AS site, c[3] AS kind, c[4] AS status, try_cast(f[5] AS DATE) AS day, try_cast(f[6] AS INTEGER) AS level, f[7] AS note
FROM t WHERE regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[5] AS DATE) IS NOT NULL AND regexp_full_match(f[6], '[0-9]?')
