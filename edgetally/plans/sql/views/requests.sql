SELECT $request_columns
FROM (SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at), $event_ts AS event_ts FROM access_logs)
WHERE edge_region IS NOT NULL
