WITH patterns AS (
    SELECT edge_region, dt, method, client_ip, path,
        count(*) AS request_count, count(*) FILTER (is_error) AS error_count,
        5 - bit_count(grouping(edge_region, dt, method, client_ip, path)) AS size,
        (SELECT count(*) FROM requests) AS all_requests,
        (SELECT count(*) FROM requests WHERE is_error) AS all_errors
    FROM requests
    GROUP BY CUBE (edge_region, dt, method, client_ip, path)
)
SELECT * EXCLUDE (size, all_requests, all_errors), (error_count / request_count) / (all_errors / all_requests) AS lift
FROM patterns
WHERE size BETWEEN 1 AND 3 AND list_count([edge_region, dt, method, client_ip, path]) = size
    AND error_count >= 5 AND 200 * error_count >= all_errors
    AND error_count * all_requests >= 2 * request_count * all_errors
