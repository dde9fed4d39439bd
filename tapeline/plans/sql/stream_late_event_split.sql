SELECT event_id, symbol, event_timestamp, ingested_at,
    max(event_timestamp) OVER (
        PARTITION BY symbol ORDER BY ingested_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark,
    (epoch_us(high_mark) - epoch_us(event_timestamp)) / 1e6 AS behind_seconds
FROM market_events
QUALIFY behind_seconds > 600
