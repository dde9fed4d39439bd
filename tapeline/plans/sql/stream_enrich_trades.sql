-- uses: trades
SELECT event_id, t.symbol, price, event_timestamp, trade_value AS notional,
    window_start AS reference_window, avg_price AS reference_price,
    price::DOUBLE / nullif(avg_price, 0) AS price_ratio
FROM trades t ASOF LEFT JOIN minute_aggregates m
    ON t.symbol = m.symbol AND event_timestamp - INTERVAL 60 SECOND >= window_start
