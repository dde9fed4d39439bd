-- uses: log_entries
WITH gaps AS (
    SELECT logged_at AS last_ok_at, lead(logged_at) OVER (ORDER BY logged_at) AS next_ok_at,
        coalesce(next_ok_at, (SELECT max(logged_at) FROM log_entries)) AS ends_at
    FROM (SELECT DISTINCT logged_at FROM log_entries WHERE source = 'refresh' AND status = 'ok')
)
SELECT last_ok_at, next_ok_at, (epoch_us(ends_at) - epoch_us(last_ok_at)) / 1e6 AS gap_seconds,
    (
        SELECT count(*) FROM log_entries
        WHERE source = 'refresh' AND status = 'error' AND logged_at > last_ok_at AND logged_at <= ends_at
    ) AS failed_runs
FROM gaps
WHERE gap_seconds > 3600
