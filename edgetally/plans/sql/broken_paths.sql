WITH answers AS (
    SELECT *, max(event_ts) FILTER (status BETWEEN 200 AND 299) OVER (PARTITION BY path) AS last_served
    FROM timed_distinct_requests
    WHERE uri IS NOT NULL
)
SELECT
    path, last_served,
    max(event_ts) AS last_missing,
    count(*) AS missing_count,
    count(DISTINCT client_ip) AS affected_clients
FROM answers
WHERE status IN (404, 410) AND event_ts > last_served
GROUP BY path, last_served
HAVING affected_clients >= 2
