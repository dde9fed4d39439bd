SELECT symbol,
    last(event_id ORDER BY event_timestamp, event_id) AS last_event_id,
    last(price ORDER BY event_timestamp, event_id) AS last_price,
    max(event_timestamp) AS last_event_timestamp, count(*) AS event_count,
    sum(quantity) AS total_quantity, max(price) AS high_price, min(price) AS low_price
FROM market_events
GROUP BY symbol
