SELECT * EXCLUDE (outcome) FROM json_lines WHERE outcome <> 'corrupt'
