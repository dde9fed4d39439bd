-- The names of the four counters.
SELECT unnest([
    'worker_message_processed_count', 'worker_message_error_count',
    'silver_refresh_success_count', 'silver_refresh_error_count'
]) AS metric
