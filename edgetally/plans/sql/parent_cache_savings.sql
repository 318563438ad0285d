WITH fetches AS (
    SELECT *, count(*) OVER (
        PARTITION BY region_tier, uri ORDER BY event_ts
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) > 0 AS is_saved
    FROM timed_distinct_requests LEFT JOIN region_entries USING (edge_region)
    WHERE NOT is_cache_hit AND method = 'GET' AND status = 200 AND uri IS NOT NULL
)
SELECT
    region_tier, event_date,
    count(*) AS miss_count,
    sum(bytes)::BIGINT AS miss_bytes,
    count(*) FILTER (is_saved) AS saved_count,
    coalesce(sum(bytes) FILTER (is_saved), 0)::BIGINT AS saved_bytes,
    saved_count / miss_count AS saved_share
FROM fetches
GROUP BY region_tier, event_date
