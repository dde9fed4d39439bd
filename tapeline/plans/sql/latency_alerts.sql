-- uses: log_entries
SELECT source || '_latency' AS policy,
    to_timestamp(floor(minute_no / minutes) * minutes * 60) AS window_start,
    count(processing_time_ms) AS sample_count,
    quantile_cont(processing_time_ms, 0.95) AS p95_ms
FROM log_entries
JOIN (VALUES ('worker', 10, 2000), ('refresh', 30, 5000)) AS policies (source, minutes, limit_ms)
    USING (source)
GROUP BY policy, window_start, limit_ms
HAVING p95_ms > limit_ms
