WITH a AS (SELECT doc_name, unnest(CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END) AS word FROM text_lines),
c AS (SELECT doc_name, word, count(*) AS n FROM a GROUP BY ALL),
d AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_docs FROM c)
SELECT doc_name, word, n, n_docs, n * ln((SELECT count(DISTINCT doc_name) FROM text_lines) / n_docs) AS weight FROM d
