SELECT *,
    started_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS started,
    finished_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS finished
FROM run_history
