-- uses: log_entries, counter_names, counter_points
WITH grid AS (
    SELECT to_timestamp(60 * unnest(range(min(minute_no), max(minute_no) + 1))) AS bucket_start
    FROM log_entries
    WHERE metric IS NOT NULL
), panels AS (
    SELECT unnest((SELECT list(metric) FROM counter_names)) AS metric, bucket_start FROM grid
)
SELECT metric, bucket_start, coalesce(delta, 0) AS delta
FROM panels LEFT JOIN counter_points USING (metric, bucket_start)
