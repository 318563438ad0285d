WITH all_hours AS (
    SELECT edge_region, event_date + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT edge_region, event_date FROM timed_requests)
)
SELECT
    edge_region, hour_start,
    coalesce(request_count, 0) AS request_count,
    coalesce(bytes_served, 0) AS bytes_served,
    coalesce(cache_hit_ratio, 0) AS cache_hit_ratio,
    coalesce(error_rate, 0) AS error_rate,
    latency_p95_ms
FROM all_hours LEFT JOIN region_hours USING (edge_region, hour_start)
