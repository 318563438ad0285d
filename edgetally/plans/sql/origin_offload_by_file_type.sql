SELECT
    edge_region,
    nullif(lower(regexp_extract(path, '\.([A-Za-z0-9]+)\z', 1)), '') AS file_type,
    count(*) AS request_count,
    count(*) FILTER (is_cache_hit) / count(*) AS cache_hit_ratio,
    sum(bytes)::BIGINT AS bytes_served,
    coalesce(sum(bytes) FILTER (NOT is_cache_hit), 0)::BIGINT AS origin_bytes,
    CASE WHEN bytes_served > 0 THEN (bytes_served - origin_bytes) / bytes_served END AS byte_hit_ratio
FROM requests
GROUP BY edge_region, file_type
