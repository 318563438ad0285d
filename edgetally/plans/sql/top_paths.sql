WITH amounts AS (
    SELECT edge_region, dt, path,
        unnest(['requests', 'origin_bytes', 'errors']) AS measure,
        unnest([count(*), sum(bytes) FILTER (NOT is_cache_hit), count(*) FILTER (is_error)])::BIGINT AS amount
    FROM requests
    WHERE uri IS NOT NULL
    GROUP BY edge_region, dt, path
)
SELECT edge_region, dt, measure,
    row_number() OVER (PARTITION BY edge_region, dt, measure ORDER BY amount DESC, path)::INTEGER AS path_rank,
    path, amount
FROM amounts
WHERE amount > 0
QUALIFY path_rank <= 10
