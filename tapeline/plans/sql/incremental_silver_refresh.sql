-- uses: trades, actual_minutes
WITH touched AS (
    SELECT symbol, minute_start AS window_start, count(*) AS new_events
    FROM trades
    WHERE ingested_at >= TIMESTAMPTZ '2026-03-10 13:24:30+00'
    GROUP BY ALL
)
SELECT *, if(new_events = event_count, 'inserted', 'updated') AS action
FROM actual_minutes JOIN touched USING (symbol, window_start)
