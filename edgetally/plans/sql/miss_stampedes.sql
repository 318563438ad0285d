WITH misses AS (
    SELECT *, max(event_ts + to_milliseconds(time_taken_ms)) OVER (
        PARTITION BY edge_region, uri ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS fetching_until
    FROM timed_distinct_requests
    WHERE NOT is_cache_hit AND method = 'GET' AND time_taken_ms > 0 AND uri IS NOT NULL
)
SELECT
    edge_region, event_date,
    count(*) AS miss_count,
    count(*) FILTER (fetching_until > event_ts) AS collapsible_count,
    collapsible_count / miss_count AS collapsible_share
FROM misses
GROUP BY edge_region, event_date
