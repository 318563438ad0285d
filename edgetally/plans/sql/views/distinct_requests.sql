SELECT $request_columns
FROM (SELECT *, $event_ts AS event_ts FROM first_copies)
