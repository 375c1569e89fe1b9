WITH a AS (SELECT doc_id, CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END AS w FROM documents),
tok AS (SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM a),
wc AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT doc_id, pos, word FROM tok
