* REPLACE (coalesce(bytes, 0) AS bytes, coalesce(dt, strftime(event_ts, '%Y-%m-%d')) AS dt),
    $is_cache_hit AS is_cache_hit,
    coalesce(status >= 400, false) AS is_error,
    split_part(uri, '?', 1) AS path
