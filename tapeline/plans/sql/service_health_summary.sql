-- uses: log_entries
SELECT source,
    count(*) FILTER (status = 'ok') AS ok_count, count(*) FILTER (status = 'error') AS error_count,
    max(logged_at) FILTER (status = 'ok') AS last_ok_at,
    max(logged_at) FILTER (status = 'error') AS last_error_at,
    last(status ORDER BY logged_at, log_id) AS last_status,
    ((SELECT epoch_us(max(logged_at)) FROM log_entries) - epoch_us(last_ok_at)) / 1e6 AS seconds_since_ok
FROM (VALUES ('worker'), ('refresh')) AS services (source)
LEFT JOIN (SELECT * FROM log_entries WHERE status IN ('ok', 'error')) USING (source)
GROUP BY source
