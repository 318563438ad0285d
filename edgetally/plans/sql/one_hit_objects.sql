WITH objects AS (
    SELECT edge_region, dt, count(*) AS popularity, greatest(max(bytes), 0) AS size
    FROM distinct_requests
    WHERE uri IS NOT NULL AND status BETWEEN 200 AND 299
    GROUP BY edge_region, dt, path
)
SELECT
    edge_region, dt,
    count(*) AS object_count,
    count(*) FILTER (popularity = 1) AS one_hit_count,
    sum(size)::BIGINT AS object_bytes,
    coalesce(sum(size) FILTER (popularity = 1), 0)::BIGINT AS one_hit_bytes,
    coalesce(one_hit_bytes / nullif(object_bytes, 0), 0) AS one_hit_byte_share
FROM objects
GROUP BY edge_region, dt
