-- uses: planned_ids
SELECT run_id, position, '1.0' AS schema_version, event_id,
    ['BTCUSDT', 'ETHUSDT', 'SOLUSDT'][(position - 1) % 3 + 1] AS symbol,
    'trade' AS event_type,
    ([67500, 3200, 150][(position - 1) % 3 + 1] + (position - 1) % 100 * 0.01)::DECIMAL(18, 8) AS price,
    (0.01 + (position - 1) % 100 * 0.001)::DECIMAL(18, 8) AS quantity,
    TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_seconds(position - 1) AS event_timestamp
FROM planned_ids
