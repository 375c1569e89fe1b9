SELECT value, count(*) AS n_rows, count(DISTINCT (file_name, line_no)) AS n_positions
FROM record_lines WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
