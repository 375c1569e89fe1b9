SELECT file_name, line_no, value FROM record_lines ORDER BY file_name, line_no LIMIT 1
