SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at)
FROM access_logs
WHERE edge_region IS NOT NULL
QUALIFY coalesce(request_id, '') = '' OR row_number() OVER (
    PARTITION BY request_id, edge_region
    ORDER BY delivered_at, "timestamp", client_ip, method, uri, status, bytes, time_taken_ms, cache_status, dt
) = 1
