WITH videos AS (
    SELECT *, row_number() OVER () AS request, split_part(uri, '/', 2) AS service, split_part(uri, '/', 3) AS title
    FROM timed_distinct_requests
    WHERE client_ip IS NOT NULL
), segments AS (
    SELECT *, event_ts + to_milliseconds(greatest(time_taken_ms, 0)) AS arrived
    FROM videos
    WHERE status BETWEEN 200 AND 399 AND regexp_full_match(path, '/(vod|live)/[^/]+/\d{1,4}p/[^/]+\.ts')
), starts AS (
    SELECT p.edge_region, p.event_date, (epoch_us(min(s.arrived)) - epoch_us(p.event_ts)) // 1000 AS waited_ms
    FROM videos AS p
    LEFT JOIN segments AS s
        ON s.client_ip = p.client_ip AND s.service = p.service AND s.title = p.title
        AND s.event_ts > p.event_ts AND s.arrived <= p.event_ts + INTERVAL 60 SECOND
    WHERE regexp_full_match(p.path, '/(vod|live)/[^/]+/master\.m3u8')
    GROUP BY p.request, p.edge_region, p.event_date, p.event_ts
)
SELECT
    edge_region, event_date,
    count(*) AS start_count,
    count(*) FILTER (waited_ms IS NULL) AS abandoned_count,
    quantile_disc(waited_ms, 0.5) AS startup_p50_ms,
    quantile_disc(waited_ms, 0.95) AS startup_p95_ms
FROM starts
GROUP BY ALL
