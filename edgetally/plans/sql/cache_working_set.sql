WITH objects AS (
    SELECT edge_region, path, count(*) AS n, greatest(max(bytes), 0) AS size
    FROM requests
    WHERE uri IS NOT NULL AND status BETWEEN 200 AND 299
    GROUP BY ALL
), prefixes AS (
    SELECT edge_region, count(*) OVER so_far AS taken, sum(n) OVER so_far AS covered, sum(size) OVER so_far AS bytes,
        sum(n) OVER (PARTITION BY edge_region) AS total
    FROM objects
    WINDOW so_far AS (PARTITION BY edge_region ORDER BY n DESC, size, path)
)
SELECT edge_region, coverage_percent,
    min(taken) AS object_count, min(covered)::BIGINT AS covered_requests, min(bytes)::BIGINT AS size_bytes
FROM (SELECT *, unnest([50, 80, 90, 99]) AS coverage_percent FROM prefixes)
WHERE 100 * covered >= coverage_percent * total
GROUP BY ALL
