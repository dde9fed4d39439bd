-- uses: deliveries
SELECT partition_id, count(*) AS record_count,
    count(*) FILTER (fault IS NULL) AS processed, count(fault) AS rejected,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    max(record_offset) - min(record_offset) + 1 - count(*) AS missing_offsets,
    arg_max(record_offset, arrival_no) FILTER (fault IS NULL) AS latest_processed_offset,
    arg_max(lag_seconds, arrival_no) FILTER (fault IS NULL) AS latest_lag_seconds
FROM deliveries
WHERE path = 'topic'
GROUP BY partition_id
