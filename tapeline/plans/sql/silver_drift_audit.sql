-- uses: actual_minutes
SELECT symbol, window_start,
    CASE
        WHEN s.event_count IS NULL THEN 'missing'
        WHEN a.event_count IS NULL THEN 'orphan'
        ELSE 'stale'
    END AS drift,
    s.event_count AS stored_count, a.event_count AS actual_count,
    s.avg_price AS stored_avg_price, a.avg_price AS actual_avg_price
FROM minute_aggregates s FULL JOIN actual_minutes a USING (symbol, window_start)
WHERE s.event_count IS DISTINCT FROM a.event_count
    OR s.avg_price != a.avg_price
    OR s.total_quantity != a.total_quantity
    OR s.first_event_timestamp != a.first_event_timestamp
    OR s.last_event_timestamp != a.last_event_timestamp
