-- uses: log_entries
WITH cells AS (
    SELECT source, to_timestamp(floor(minute_no / 60) * 3600) AS window_start,
        len([k FOR k IN range(1024) IF pow(2, k) <= processing_time_ms])::INT AS bucket_no,
        count(*) AS sample_count
    FROM log_entries
    WHERE source IS NOT NULL AND processing_time_ms IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(sample_count) OVER (PARTITION BY source, window_start ORDER BY bucket_no)
        / sum(sample_count) OVER (PARTITION BY source, window_start) AS cumulative_share
FROM cells
