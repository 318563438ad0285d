SELECT count(*) AS corrupt_rows FROM json_lines WHERE outcome = 'corrupt'
