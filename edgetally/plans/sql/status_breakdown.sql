SELECT
    edge_region, dt,
    count(*) AS request_count,
    count(*) FILTER (status BETWEEN 200 AND 299) AS count_2xx,
    count(*) FILTER (status BETWEEN 300 AND 399) AS count_3xx,
    count(*) FILTER (status BETWEEN 400 AND 499) AS count_4xx,
    count(*) FILTER (status BETWEEN 500 AND 599) AS count_5xx,
    request_count - count_2xx - count_3xx - count_4xx - count_5xx AS count_other,
    first(status ORDER BY same_status DESC, status) FILTER (is_error) AS top_error_status
FROM (SELECT *, count(*) OVER (PARTITION BY edge_region, dt, status) AS same_status FROM requests)
GROUP BY edge_region, dt
