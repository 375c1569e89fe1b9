WITH fl AS (SELECT list_name, lower(field_name) AS name, CASE WHEN count(*) = 1 THEN min(pos) END AS pos FROM field_lists GROUP BY list_name, lower(field_name)),
r AS (SELECT rule_id, count(DISTINCT mode) AS nm, count(DISTINCT list_name) AS nl, min(mode) AS mode FROM filter_rules GROUP BY rule_id),
c AS (SELECT fr.rule_id, fr.wanted, fl.pos FROM filter_rules fr LEFT JOIN fl ON fl.list_name = fr.list_name AND fl.name = lower(fr.field_name)),
good AS (SELECT r.rule_id, r.mode FROM r WHERE nm = 1 AND nl = 1 AND mode IN ('keep', 'drop') AND NOT EXISTS (SELECT 1 FROM c WHERE c.rule_id = r.rule_id AND c.pos IS NULL)),
q AS (SELECT row_number() OVER () AS rid, file_name, line_no, value, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM record_lines),
m AS (SELECT q.rid, g.rule_id, g.mode, bool_and(q.f[c.pos + 1] IS NOT DISTINCT FROM c.wanted) AS ok FROM q CROSS JOIN good g JOIN c ON c.rule_id = g.rule_id GROUP BY q.rid, g.rule_id, g.mode),
hits AS (SELECT m.rule_id, q.file_name, q.line_no, q.value FROM m JOIN q USING (rid) WHERE (m.mode = 'keep' AND m.ok) OR (m.mode = 'drop' AND NOT m.ok))
SELECT rule_id, file_name, line_no, value FROM hits
