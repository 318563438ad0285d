SELECT request_id, "timestamp", $event_ts AS event_ts FROM access_logs
