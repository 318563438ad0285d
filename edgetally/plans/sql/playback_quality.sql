WITH segments AS (
    SELECT *, split_part(uri, '/', 2) AS service, split_part(uri, '/', 3) AS title,
        TRY_CAST(split_part(uri, '/', 4)[:-2] AS INTEGER) AS height
    FROM timed_requests
    WHERE client_ip IS NOT NULL AND regexp_full_match(uri, '/(vod|live)/[^/]+/\d{1,4}p/[^/]+\.ts')
), steps AS (
    SELECT *, CASE WHEN event_ts <= lag(event_ts) OVER in_order + INTERVAL 60 SECOND
        THEN height - lag(height) OVER in_order
    END AS step
    FROM segments
    WINDOW in_order AS (PARTITION BY client_ip, service, title ORDER BY event_ts, height, edge_region)
)
SELECT
    edge_region, event_date, service,
    count(*) AS segment_count,
    count(DISTINCT client_ip) AS viewer_count,
    count(*) FILTER (is_error) AS error_count,
    avg(height) AS mean_height,
    count(*) FILTER (step > 0) AS up_switches,
    count(*) FILTER (step < 0) AS down_switches
FROM steps
GROUP BY ALL
