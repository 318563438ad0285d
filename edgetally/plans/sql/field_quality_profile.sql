WITH cells AS (
    SELECT dt, unnest([
        {'field_name': 'timestamp', 'value': "timestamp", 'invalid': $event_ts IS NULL},
        {'field_name': 'client_ip', 'value': client_ip, 'invalid': trim(client_ip, ' ') = ''},
        {'field_name': 'method', 'value': method, 'invalid': trim(method, ' ') = ''},
        {'field_name': 'uri', 'value': uri, 'invalid': trim(uri, ' ') = ''},
        {'field_name': 'status', 'value': status::VARCHAR, 'invalid': status NOT BETWEEN 100 AND 599},
        {'field_name': 'bytes', 'value': bytes::VARCHAR, 'invalid': bytes < 0},
        {'field_name': 'time_taken_ms', 'value': time_taken_ms::VARCHAR, 'invalid': time_taken_ms < 0},
        {'field_name': 'cache_status', 'value': cache_status, 'invalid': trim(cache_status, ' ') = ''},
        {'field_name': 'edge_region', 'value': edge_region, 'invalid': trim(edge_region, ' ') = ''},
        {'field_name': 'request_id', 'value': request_id, 'invalid': trim(request_id, ' ') = ''}
    ], recursive := true)
    FROM access_logs
)
SELECT
    dt, field_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(value) FILTER (invalid) AS invalid_count,
    count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY dt, field_name
