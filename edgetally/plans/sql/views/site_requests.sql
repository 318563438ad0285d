SELECT $request_columns
FROM (SELECT *, $event_ts AS event_ts FROM site_logs)
WHERE edge_region IS NOT NULL
