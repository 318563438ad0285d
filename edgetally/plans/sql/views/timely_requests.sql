SELECT * FROM timed_requests WHERE event_ts BETWEEN delivered_at - INTERVAL 2 HOUR AND delivered_at
