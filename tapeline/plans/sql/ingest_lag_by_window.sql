-- uses: trades
SELECT source_topic, to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS window_start,
    count(*) AS event_count,
    min(lag_seconds) AS min_lag, avg(lag_seconds) AS avg_lag, max(lag_seconds) AS max_lag,
    quantile_cont(lag_seconds, 0.5) AS p50_lag,
    quantile_cont(lag_seconds, 0.95) AS p95_lag,
    quantile_cont(lag_seconds, 0.99) AS p99_lag
FROM trades
GROUP BY ALL
