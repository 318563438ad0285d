WITH changes AS (
    SELECT edge_region, unnest([event_ts, event_ts + to_milliseconds(time_taken_ms)]) AS instant,
        unnest([1, -1]) AS change
    FROM timed_requests
    WHERE time_taken_ms > 0
)
SELECT
    edge_region, instant::DATE AS event_date,
    count(*) AS request_count,
    max(in_flight)::BIGINT AS peak_in_flight,
    first(instant ORDER BY in_flight DESC, instant) AS peak_at
FROM (SELECT *, sum(change) OVER (PARTITION BY edge_region ORDER BY instant) AS in_flight FROM changes)
WHERE change = 1
GROUP BY ALL
