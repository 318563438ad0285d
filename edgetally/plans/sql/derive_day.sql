SELECT request_id, "timestamp", dt AS folder, coalesce(dt, strftime($event_ts, '%Y-%m-%d')) AS dt FROM access_logs
