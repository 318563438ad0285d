WITH uses AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY edge_region, path ORDER BY event_ts) AS last_used
    FROM timed_distinct_requests
    WHERE uri IS NOT NULL AND status BETWEEN 200 AND 299
)
SELECT
    edge_region, lifetime_minutes,
    count(*) AS request_count,
    count(*) FILTER (is_cache_hit) / count(*) AS cache_hit_ratio,
    count(*) FILTER (event_ts <= last_used + to_minutes(lifetime_minutes)) AS repeat_count,
    repeat_count / request_count AS reachable_hit_ratio
FROM (SELECT *, unnest([1, 10, 60, 360, 1440]) AS lifetime_minutes FROM uses)
GROUP BY edge_region, lifetime_minutes
