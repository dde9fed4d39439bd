-- uses: trades, actual_minutes
WITH lateness AS (
    SELECT symbol, minute_start AS window_start, count(*) FILTER (lag_seconds > 60) AS late_count,
        max(lag_seconds) AS max_lag_seconds
    FROM trades
    GROUP BY ALL
)
SELECT * FROM actual_minutes JOIN lateness USING (symbol, window_start)
