SELECT file_name, chunk, period_date FROM decided WHERE has_lines
