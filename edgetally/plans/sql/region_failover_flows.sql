WITH moves AS (
    SELECT *, lag(edge_region) OVER in_order AS from_region, lag(is_error) OVER in_order AS after_error
    FROM timed_requests
    WHERE client_ip IS NOT NULL
    WINDOW in_order AS (PARTITION BY client_ip ORDER BY event_ts, edge_region, status NULLS FIRST)
    QUALIFY from_region <> edge_region AND event_ts <= lag(event_ts) OVER in_order + INTERVAL 5 MINUTE
)
SELECT
    event_date, from_region, edge_region AS to_region,
    count(*) AS move_count,
    count(DISTINCT client_ip) AS client_count,
    count(*) FILTER (after_error) AS after_error_count
FROM moves
GROUP BY ALL
