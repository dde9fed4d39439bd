-- uses: log_entries
WITH slotted AS (
    SELECT floor(minute_no / 30)::BIGINT AS slot, metric FROM log_entries
), silent AS (
    SELECT slot, count(*) FILTER (metric = 'worker_message_error_count') AS errors
    FROM (SELECT unnest(range(min(slot), max(slot) + 1)) AS slot FROM slotted)
    LEFT JOIN slotted USING (slot)
    GROUP BY slot
    HAVING count(*) FILTER (metric = 'worker_message_processed_count') = 0
)
SELECT to_timestamp(min(slot) * 1800) AS silent_from, to_timestamp(max(slot + 1) * 1800) AS silent_until,
    count(*) AS silent_windows, sum(errors)::BIGINT AS error_count
FROM (SELECT *, slot - row_number() OVER (ORDER BY slot) AS island FROM silent)
GROUP BY island
