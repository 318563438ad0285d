WITH mistyped AS (
    SELECT file_id, line_no, CASE WHEN json_valid(line) THEN line ELSE 'null' END::JSON AS document
    FROM json_lines JOIN access_log_lines USING (file_id, line_no)
    WHERE outcome = 'corrupt'
), coerced AS (
    SELECT *, list_transform(['status', 'bytes', 'time_taken_ms'], lambda field: CASE
        WHEN regexp_full_match(document ->> field, ' *[+-]?\d+ *') THEN TRY_CAST(trim(document ->> field) AS BIGINT)
        WHEN json_type(document, field) = 'DOUBLE'
            THEN TRY_CAST(trunc(TRY_CAST(document ->> field AS DOUBLE)) AS BIGINT)
    END) AS numbers
    FROM mistyped
    WHERE json_type(document) = 'OBJECT'
)
SELECT
    file_id, line_no,
    document ->> 'edge_region' AS edge_region,
    document ->> 'request_id' AS request_id,
    TRY_CAST(numbers[1] AS INTEGER) AS status,
    coalesce(numbers[2], 0) AS bytes,
    TRY_CAST(numbers[3] AS INTEGER) AS time_taken_ms,
    (list_count([document ->> 'status', document ->> 'bytes', document ->> 'time_taken_ms'])
        - list_count([status, numbers[2], time_taken_ms]))::INTEGER AS lost_fields
FROM coerced
