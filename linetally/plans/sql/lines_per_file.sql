SELECT file_name, min(loaded_at) AS loaded_at, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
  max(line_no) AS max_line_no FROM record_lines GROUP BY file_name
