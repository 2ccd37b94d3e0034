SELECT * FROM dim_lines
