SELECT request_id, status, coalesce(status >= 400, false) AS is_error FROM access_logs
