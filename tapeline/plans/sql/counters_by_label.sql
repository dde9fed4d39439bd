-- uses: log_entries
SELECT metric, to_timestamp(minute_no * 60) AS bucket_start,
    if(metric = 'worker_message_processed_count', coalesce(symbol, ''), '') AS symbol,
    if(source = 'worker', coalesce(source_topic, ''), '') AS source_topic,
    if(status = 'error', coalesce(error_type, ''), '') AS error_type,
    count(*) AS delta
FROM log_entries
WHERE metric IS NOT NULL
GROUP BY ALL
