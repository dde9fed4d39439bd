-- uses: explained_deliveries
SELECT request_id, 'pubsub-worker' AS service, 'pubsub-worker' AS component,
    'process_message' AS operation, source_topic, arrived_at AS timestamp_utc,
    if(fault IS NULL, 'ok', 'error') AS status,
    fault AS error_type,
    explanation AS error_message,
    if(fault IS NULL OR fault = 'overflow', event_id, NULL) AS event_id,
    if(fault IS NULL OR fault = 'overflow', symbol, NULL) AS symbol,
    0::DOUBLE AS processing_time_ms
FROM explained_deliveries
WHERE path = 'push' AND envelope_fault IS NULL
