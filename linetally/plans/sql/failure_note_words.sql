WITH l AS (SELECT DISTINCT file_name, line_no, value FROM record_lines),
f AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM l),
n AS (SELECT coalesce(f[4] = 'fail', false) AS failed, list_distinct(string_split(f[7], ' ')) AS words FROM f WHERE f[7] IS NOT NULL),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE failed) AS f FROM n),
w AS (SELECT failed, unnest(words) AS word FROM n)
SELECT word, count(*) AS n_lines, count(*) FILTER (WHERE failed) AS n_failed,
  count(*) FILTER (WHERE failed) / nullif(any_value(t.f), 0) / (count(*) / any_value(t.n)) AS lift
FROM w, t WHERE word <> '' GROUP BY word
