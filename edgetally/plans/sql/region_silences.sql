WITH gaps AS (
    SELECT edge_region, lag(event_ts) OVER (PARTITION BY edge_region ORDER BY event_ts) AS silent_from,
        event_ts AS silent_until
    FROM timed_requests
    QUALIFY silent_until > silent_from + INTERVAL 60 MINUTE
)
SELECT gaps.*,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
    count(other.event_ts) AS other_requests
FROM gaps LEFT JOIN timed_requests AS other ON other.event_ts > silent_from AND other.event_ts < silent_until
GROUP BY ALL
