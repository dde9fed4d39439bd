-- uses: log_entries
WITH published AS (
    SELECT event_id, count(DISTINCT receipt_id) AS receipts, min(published_at) AS published_at
    FROM publish_receipts
    WHERE message_id IS NOT NULL
    GROUP BY event_id
), logged AS (
    SELECT event_id, count(*) FILTER (status = 'ok') AS oks, count(*) FILTER (status = 'error') AS errors
    FROM log_entries
    WHERE source = 'worker' AND status IN ('ok', 'error') AND event_id IS NOT NULL
    GROUP BY event_id
), ids AS (
    SELECT event_id FROM published
    UNION SELECT event_id FROM logged
    UNION SELECT event_id FROM market_events WHERE source_topic = 'market-events-raw'
)
SELECT event_id, coalesce(receipts, 0) AS publish_count, coalesce(oks, 0) AS ok_count,
    coalesce(errors, 0) AS error_count, ingested_at IS NOT NULL AS stored,
    CASE
        WHEN publish_count = 0 THEN 'unpublished'
        WHEN NOT stored THEN 'lost'
        WHEN ok_count = 0 THEN 'unlogged'
        ELSE 'complete'
    END AS verdict,
    (epoch_us(ingested_at) - epoch_us(published_at)) / 1e6 AS seconds_to_store
FROM ids
LEFT JOIN published USING (event_id)
LEFT JOIN logged USING (event_id)
LEFT JOIN market_events USING (event_id)
