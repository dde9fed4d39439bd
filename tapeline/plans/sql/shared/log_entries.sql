-- Each log entry once, with the typed fields of its line and the service and counter it belongs to.
WITH parsed AS (
    SELECT DISTINCT ON (log_id) *,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
            THEN line_text::JSON END AS doc
    FROM service_logs
), members AS (
    SELECT log_id, member.key, member.type, member.value ->> '$' AS text
    FROM parsed, json_each(doc) AS member
), fields AS (
    SELECT log_id,
        map(list(key) FILTER (type = 'VARCHAR'), list(text) FILTER (type = 'VARCHAR')) AS strings,
        map(
            list(key) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
            list(text) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        ) AS numbers
    FROM members
    GROUP BY log_id
)
SELECT parsed.*, numbers,
    floor(epoch(logged_at) / 60)::BIGINT AS minute_no,
    strings['service'] AS service,
    strings['operation'] AS operation,
    strings['status'] AS status,
    strings['event_id'] AS event_id,
    strings['symbol'] AS symbol,
    strings['source_topic'] AS source_topic,
    strings['error_type'] AS error_type,
    coalesce(strings['error_message'], strings['error']) AS error_message,
    numbers['processing_time_ms']::DOUBLE AS processing_time_ms,
    resource_type = 'cloud_run_revision' AND resource_name = 'pubsub-worker' AS on_worker,
    on_worker AND contains(http_request.request_url, '/pubsub/push') AS is_push,
    resource_type = 'cloud_run_job' AND service = 'silver-refresh-job'
        AND operation = 'refresh_market_event_minute_aggregates' AS is_any_refresh,
    CASE
        WHEN on_worker AND service = 'pubsub-worker' AND operation = 'process_message' THEN 'worker'
        WHEN is_any_refresh AND resource_name = 'silver-refresh-job' THEN 'refresh'
    END AS source,
    CASE
        WHEN source = 'worker' AND status = 'ok' THEN 'worker_message_processed_count'
        WHEN source = 'worker' AND status = 'error' THEN 'worker_message_error_count'
        WHEN source = 'refresh' AND status = 'ok' THEN 'silver_refresh_success_count'
        WHEN is_any_refresh AND status = 'error' THEN 'silver_refresh_error_count'
    END AS metric
FROM parsed LEFT JOIN fields USING (log_id)
