WITH w AS (SELECT list_filter(string_split(text, ' '), lambda x: x <> '') AS w FROM text_lines WHERE text IS NOT NULL),
p AS (SELECT unnest(list_zip(w[1:len(w) - 1], w[2:])) AS p FROM w WHERE len(w) > 1)
SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS n FROM p GROUP BY ALL
