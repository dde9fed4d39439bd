-- uses: log_entries
WITH errors AS (
    SELECT 'worker_errors' AS policy, 5 AS minutes, minute_no
    FROM log_entries WHERE metric = 'worker_message_error_count'
    UNION ALL
    SELECT 'refresh_errors', 15, minute_no FROM log_entries WHERE metric = 'silver_refresh_error_count'
    UNION ALL
    SELECT 'push_5xx', 5, minute_no FROM log_entries WHERE is_push AND http_request.status >= 500
)
SELECT policy, to_timestamp((minute_no + later) * 60) AS evaluated_at, count(*) AS error_count
FROM (SELECT *, unnest(range(1, minutes + 1)) AS later FROM errors)
GROUP BY ALL
