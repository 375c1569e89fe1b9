SELECT DISTINCT file_name, line_no, value, loaded_at FROM record_lines
