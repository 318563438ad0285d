WITH documents AS (
    SELECT dt, CASE WHEN json_valid(line) THEN line ELSE 'null' END::JSON AS document FROM access_log_lines
), objects AS (
    SELECT dt, list_distinct(json_keys(document)) AS keys, count(*) OVER (PARTITION BY dt) AS object_count
    FROM documents
    WHERE json_type(document) = 'OBJECT'
)
SELECT
    dt, key,
    key IN ('timestamp', 'client_ip', 'method', 'uri', 'status', 'bytes', 'time_taken_ms', 'cache_status',
        'edge_region', 'request_id') AS is_log_field,
    count(*) AS line_count,
    count(*) / object_count AS line_share
FROM (SELECT dt, unnest(keys) AS key, object_count FROM objects)
GROUP BY dt, key, object_count
