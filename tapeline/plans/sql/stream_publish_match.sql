-- uses: log_entries
SELECT receipt_id, r.event_id, published_at, min(logged_at) AS processed_at,
    (epoch_us(processed_at) - epoch_us(published_at)) / 1e6 AS wait_seconds,
    if(processed_at IS NULL, 'expired', 'processed') AS outcome
FROM publish_receipts r LEFT JOIN log_entries l
    ON l.event_id = r.event_id AND metric = 'worker_message_processed_count'
    AND logged_at BETWEEN published_at AND published_at + INTERVAL 600 SECOND
WHERE message_id IS NOT NULL
GROUP BY receipt_id, r.event_id, published_at
