SELECT event_id, 'market-events-raw' AS topic,
    json_object(
        'schema_version', '1.0',
        'event_id', event_id,
        'symbol', symbol,
        'event_type', event_type,
        'price', price::VARCHAR,
        'quantity', quantity::VARCHAR,
        'event_timestamp',
        replace(strftime(timezone('UTC', event_timestamp), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')
    )::VARCHAR AS message
FROM market_events
WHERE event_id != '' AND symbol != '' AND event_type = 'trade' AND price > 0 AND quantity > 0
