WITH hops AS (
    SELECT request_id, edge_region, max(time_taken_ms) AS ms, bool_or(is_cache_hit) AS hit, bool_or(is_error) AS failed
    FROM requests
    WHERE request_id <> ''
    GROUP BY ALL
)
SELECT
    request_id,
    count(*)::INTEGER AS hop_count,
    list(edge_region ORDER BY ms DESC NULLS LAST, edge_region) AS route,
    max(ms) AS outer_ms,
    CASE WHEN count(ms) = count(*) THEN min(ms) END AS inner_ms,
    bool_or(hit) AS any_hit,
    bool_or(failed) AS any_error
FROM hops
GROUP BY request_id
HAVING count(*) > 1
