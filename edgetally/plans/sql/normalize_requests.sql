SELECT
    "timestamp", client_ip, method, uri, status, bytes, time_taken_ms, cache_status, edge_region, request_id,
    event_ts, dt, is_cache_hit, is_error
FROM requests
