SELECT request_id, cache_status, $is_cache_hit AS is_cache_hit FROM access_logs
