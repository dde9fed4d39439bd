-- uses: log_entries
SELECT metric, to_timestamp(floor(minute_no / 5) * 300) AS window_start, count(*) AS error_count,
    min(logged_at) AS first_error_at, min(received_at) AS raised_at
FROM log_entries
WHERE metric IS NOT NULL AND status = 'error'
GROUP BY ALL
