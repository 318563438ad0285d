SELECT $request_columns
FROM (SELECT *, $event_ts AS event_ts FROM json_lines)
WHERE outcome = 'kept'
