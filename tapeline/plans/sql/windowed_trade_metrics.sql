-- uses: trades
SELECT window_minutes, symbol,
    to_timestamp(floor(epoch(minute_start) / 60 / window_minutes) * 60 * window_minutes) AS window_start,
    first(price ORDER BY event_timestamp, event_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY event_timestamp, event_id) AS close_price,
    count(*) AS event_count, sum(quantity) AS total_quantity, avg(price::DOUBLE) AS avg_price,
    sum(trade_value) / nullif(sum(quantity), 0) AS vwap
FROM (SELECT *, unnest([5, 60, 1440]) AS window_minutes FROM trades)
GROUP BY ALL
