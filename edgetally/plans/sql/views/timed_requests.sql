SELECT *, event_ts::DATE AS event_date, date_trunc('hour', event_ts) AS hour_start
FROM requests
WHERE event_ts IS NOT NULL
