-- uses: trades
SELECT symbol, to_timestamp(floor(epoch(minute_start) / 3600) * 3600) AS window_start,
    count(*) AS event_count,
    count(*) FILTER (lag_seconds > 60) AS late_count,
    count(*) FILTER (lag_seconds < 0) AS early_count,
    count(*) FILTER (lag_seconds > 60) / count(*) AS late_share,
    max(lag_seconds) AS max_lag_seconds
FROM trades
GROUP BY ALL
