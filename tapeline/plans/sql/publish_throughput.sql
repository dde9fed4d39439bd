SELECT run_id, count(*) AS call_count, count(message_id) AS published_count,
    count(DISTINCT message_id) AS message_id_count, count(*) - count(message_id) AS error_count,
    first(message_id ORDER BY published_at, receipt_id) FILTER (message_id IS NOT NULL)
        AS first_message_id,
    last(message_id ORDER BY published_at, receipt_id) FILTER (message_id IS NOT NULL)
        AS last_message_id,
    (epoch_us(max(published_at)) - epoch_us(min(published_at))) / 1e6 AS elapsed_seconds,
    published_count / nullif(elapsed_seconds, 0) AS messages_per_second
FROM (SELECT DISTINCT * FROM publish_receipts WHERE run_id IS NOT NULL)
GROUP BY run_id
