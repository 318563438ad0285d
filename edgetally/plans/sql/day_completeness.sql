SELECT
    event_date, wait_hours,
    count(*) AS request_count,
    count(*) FILTER (delivered_at <= event_date + to_hours(24 + wait_hours)) AS delivered_count,
    delivered_count / request_count AS completeness
FROM (SELECT *, unnest([0, 1, 2, 6, 24, 72]) AS wait_hours FROM timed_requests)
GROUP BY event_date, wait_hours
