-- The four counters per minute.
-- uses: log_entries
SELECT metric, to_timestamp(minute_no * 60) AS bucket_start, count(*) AS delta
FROM log_entries
WHERE metric IS NOT NULL
GROUP BY ALL
