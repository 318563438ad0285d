WITH counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY edge_region, path ORDER BY event_ts
            RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) > 0 AS same_path,
        count(*) OVER (PARTITION BY edge_region, uri ORDER BY event_ts
            RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) > 0 AS same_uri
    FROM timed_requests
    WHERE method = 'GET' AND status = 200 AND uri IS NOT NULL
)
SELECT
    edge_region, event_date,
    count(*) AS miss_count,
    count(*) FILTER (same_path) AS avoidable_count,
    coalesce(sum(bytes) FILTER (same_path), 0)::BIGINT AS avoidable_bytes,
    count(*) FILTER (same_path AND NOT same_uri) AS query_only_count
FROM counted
WHERE NOT is_cache_hit
GROUP BY ALL
