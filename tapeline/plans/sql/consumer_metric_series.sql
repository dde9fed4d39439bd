-- uses: deliveries
WITH records AS (
    SELECT *, count(*) FILTER (fault IS NULL) OVER (ORDER BY arrival_no) AS processed
    FROM deliveries
    WHERE path = 'topic'
)
SELECT partition_id, record_offset,
    unnest(['events_processed_total', 'latest_processed_offset', 'processing_lag_seconds'])
        AS metric_name,
    unnest([processed::DOUBLE, record_offset::DOUBLE, lag_seconds]) AS metric_value,
    arrived_at AS measured_at
FROM records
WHERE fault IS NULL
UNION ALL
SELECT partition_id, record_offset, 'consumer_errors_total', 1, arrived_at
FROM records
WHERE fault IS NOT NULL
