WITH totals AS (
    SELECT *, coalesce(metric_value <= lag(metric_value) OVER (ORDER BY metric_id), true) AS restarts
    FROM consumer_metrics
    WHERE metric_name = 'events_processed_total' AND isfinite(metric_value)
), sessions AS (
    SELECT min(metric_id) AS first_metric_id, count(*) AS sample_count,
        min(measured_at) AS started_at, max(measured_at) AS ended_at,
        arg_max(metric_value, metric_id) AS processed,
        lead(min(metric_id), 1, 9223372036854775807) OVER (ORDER BY session_no) AS next_id
    FROM (SELECT *, count(*) FILTER (restarts) OVER (ORDER BY metric_id) AS session_no FROM totals)
    GROUP BY session_no
)
SELECT * EXCLUDE (next_id),
    (
        SELECT count(*) FROM consumer_metrics
        WHERE metric_name = 'consumer_errors_total' AND isfinite(metric_value)
            AND metric_id > first_metric_id AND metric_id < next_id
    ) AS error_count
FROM sessions
