-- The public columns of every trade, with its place in serving order.
SELECT row_number() OVER (ORDER BY ingested_at DESC, event_id DESC) AS position,
    event_id, symbol, event_type, price::DOUBLE AS price, quantity::DOUBLE AS quantity,
    event_timestamp, ingested_at, source_topic
FROM market_events
