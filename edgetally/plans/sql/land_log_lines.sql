SELECT * FROM json_lines
