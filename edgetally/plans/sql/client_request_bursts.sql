WITH spans AS (
    SELECT client_ip, event_ts, count(*) OVER span AS sent, count(*) FILTER (is_error) OVER span AS failed
    FROM timed_requests
    WHERE client_ip IS NOT NULL
    WINDOW span AS (PARTITION BY client_ip ORDER BY epoch_us(event_ts) RANGE 59999999 PRECEDING)
)
SELECT
    client_ip,
    count(*) AS request_count,
    max(sent) AS peak_requests,
    first(event_ts ORDER BY sent DESC, event_ts) AS peak_end,
    first(failed ORDER BY sent DESC, event_ts) AS peak_errors
FROM spans
GROUP BY client_ip
