-- uses: log_entries
SELECT log_id, logged_at, resource_name,
    CASE
        WHEN doc IS NULL THEN 'text'
        WHEN source IS NOT NULL THEN source
        WHEN resource_name = 'topic-consumer' THEN 'consumer'
        ELSE 'other'
    END AS kind,
    service, operation, status, event_id, symbol, source_topic, error_type, error_message,
    processing_time_ms,
    numbers['processing_lag_seconds']::DOUBLE AS processing_lag_seconds,
    try_cast(regexp_extract(numbers['offset'], '^-?\d+$') AS BIGINT) AS record_offset,
    try_cast(regexp_extract(numbers['affected_rows'], '^-?\d+$') AS BIGINT) AS affected_rows
FROM log_entries
WHERE line_text IS NOT NULL
