SELECT request_id, coalesce(bytes, 0) AS bytes FROM access_logs
