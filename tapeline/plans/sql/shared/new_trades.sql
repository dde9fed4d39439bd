-- The valid deliveries of events that are not stored yet, as rows of the event table.
-- uses: deliveries
SELECT path, arrival_no, event_id, symbol, 'trade' AS event_type, price, quantity, event_timestamp,
    arrived_at AS ingested_at, source_topic, raw_payload
FROM deliveries ANTI JOIN market_events USING (event_id)
WHERE fault IS NULL
