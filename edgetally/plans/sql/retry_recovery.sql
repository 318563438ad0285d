WITH instants AS (
    SELECT client_ip, uri, event_ts, coalesce(bool_or(status BETWEEN 200 AND 399), false) AS succeeded
    FROM timed_requests
    GROUP BY ALL
), follow_ups AS (
    SELECT client_ip, uri, event_ts,
        (epoch_us(lead(event_ts) OVER in_order) - epoch_us(event_ts)) / 1e6 AS wait,
        lead(succeeded) OVER in_order AS healed
    FROM instants
    WINDOW in_order AS (PARTITION BY client_ip, uri ORDER BY event_ts)
)
SELECT
    edge_region, status,
    count(*) AS error_count,
    count(*) FILTER (wait <= 60) AS retried_count,
    count(*) FILTER (wait <= 60 AND healed) AS recovered_count,
    avg(wait) FILTER (wait <= 60) AS mean_wait_seconds
FROM timed_requests JOIN follow_ups USING (client_ip, uri, event_ts)
WHERE is_error
GROUP BY ALL
