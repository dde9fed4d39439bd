-- uses: runs, trades
WITH traded AS (
    SELECT run_id, symbol, minute_start AS window_start,
        count(*) AS stored,
        count(*) FILTER (source_topic = 'market-events-raw') AS pushed
    FROM runs JOIN trades ON starts_with(event_id, prefix)
    GROUP BY ALL
), whole_minutes AS (
    SELECT symbol, minute_start AS window_start, count(*) AS all_trades,
        min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
    FROM trades
    GROUP BY ALL
)
SELECT run_id, symbol,
    coalesce(sum(stored), 0)::BIGINT AS stored_events,
    coalesce(sum(pushed), 0)::BIGINT AS pushed_events,
    count(window_start) AS minutes,
    count(*) FILTER (
        event_count >= all_trades
        AND first_event_timestamp <= first_at AND last_event_timestamp >= last_at
    ) AS reflected_minutes,
    minutes > 0 AND reflected_minutes = minutes AS rolled_up
FROM runs
    LEFT JOIN traded USING (run_id)
    LEFT JOIN whole_minutes USING (symbol, window_start)
    LEFT JOIN minute_aggregates USING (symbol, window_start)
GROUP BY run_id, symbol
