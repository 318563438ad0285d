SELECT
    edge_region, event_date,
    count(*) AS request_count,
    count(*) FILTER (delay > 7200) AS late_count,
    count(*) FILTER (delay < 0) AS future_count,
    count(*) FILTER (dt::DATE <> event_date) AS misfiled_count,
    list_sort(list(delay))[(95 * count(*) + 99) // 100] AS lag_p95_seconds,
    max(delay) AS lag_max_seconds
FROM (SELECT *, (epoch_us(delivered_at) - epoch_us(event_ts)) / 1e6 AS delay FROM timed_requests)
GROUP BY edge_region, event_date
