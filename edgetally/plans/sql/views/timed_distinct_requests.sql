SELECT *, event_ts::DATE AS event_date, date_trunc('hour', event_ts) AS hour_start
FROM distinct_requests
WHERE event_ts IS NOT NULL
