SELECT
    dt, file_id,
    count(outcome) AS line_count,
    count(*) FILTER (outcome = 'corrupt') AS corrupt_count,
    count(*) FILTER (outcome = 'no_region') AS no_region_count,
    count(*) FILTER (outcome = 'kept') AS kept_count,
    corrupt_count / greatest(line_count, 1) AS corrupt_share,
    min(line_no) FILTER (outcome = 'corrupt') AS first_corrupt_line,
    20 * corrupt_count > line_count AS alert
FROM access_log_lines LEFT JOIN json_lines USING (dt, file_id, line_no)
GROUP BY dt, file_id
