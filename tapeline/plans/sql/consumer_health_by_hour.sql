SELECT to_timestamp(floor(epoch(measured_at) / 3600) * 3600) AS window_start,
    count(*) FILTER (metric_name = 'events_processed_total') AS processed,
    count(*) FILTER (metric_name = 'consumer_errors_total') AS error_count,
    last(metric_value ORDER BY measured_at, metric_id)
        FILTER (metric_name = 'latest_processed_offset') AS last_offset,
    avg(metric_value) FILTER (metric_name = 'processing_lag_seconds') AS avg_lag_seconds,
    max(metric_value) FILTER (metric_name = 'processing_lag_seconds') AS max_lag_seconds
FROM consumer_metrics
WHERE isfinite(metric_value) AND metric_name IN (
    'events_processed_total', 'consumer_errors_total', 'latest_processed_offset', 'processing_lag_seconds'
)
GROUP BY ALL
