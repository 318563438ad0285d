SELECT file_id, line_no, status, bytes, time_taken_ms FROM csv_lines
