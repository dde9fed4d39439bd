-- uses: log_entries
SELECT to_timestamp(floor(minute_no / 60) * 3600) AS window_start,
    coalesce(symbol, '') AS symbol, coalesce(source_topic, '') AS source_topic,
    count(*) AS sample_count,
    quantile_cont(processing_time_ms, 0.5) AS p50_ms,
    quantile_cont(processing_time_ms, 0.95) AS p95_ms,
    quantile_cont(processing_time_ms, 0.99) AS p99_ms,
    max(processing_time_ms) AS max_ms
FROM log_entries
WHERE source = 'worker' AND processing_time_ms IS NOT NULL
GROUP BY ALL
