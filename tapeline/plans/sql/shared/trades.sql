-- Stored trades with their minute, ingest lag and value.
SELECT *,
    to_timestamp(floor(epoch(event_timestamp) / 60) * 60) AS minute_start,
    (epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS lag_seconds,
    price::DOUBLE * quantity::DOUBLE AS trade_value
FROM market_events
