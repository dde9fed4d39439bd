-- uses: log_entries
WITH firing AS (
    SELECT metric, floor(minute_no / 5) AS slot, count(*) AS errors
    FROM log_entries
    WHERE metric IS NOT NULL AND status = 'error'
    GROUP BY ALL
), islands AS (
    SELECT *, slot - row_number() OVER (PARTITION BY metric ORDER BY slot) AS island FROM firing
)
SELECT metric, to_timestamp(min(slot) * 300) AS opened_at, to_timestamp(max(slot + 1) * 300) AS closed_at,
    sum(errors)::BIGINT AS error_count, max(errors) AS peak_count
FROM islands
GROUP BY metric, island
