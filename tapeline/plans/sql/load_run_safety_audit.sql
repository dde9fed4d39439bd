-- uses: log_entries, run_events
WITH calls AS (
    SELECT *, count(*) FILTER (message_id IS NULL) OVER (
        PARTITION BY run_id ORDER BY published_at, receipt_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_failures
    FROM (SELECT DISTINCT * FROM publish_receipts WHERE run_id IS NOT NULL)
), processed AS (
    SELECT run_id, max(processed_at) AS processed_at FROM run_events GROUP BY run_id
), spans AS (
    SELECT run_id, min(published_at) AS started_at,
        greatest(max(published_at), max(processed_at)) AS ended_at,
        count(*) FILTER (message_id IS NULL) AS failed_calls,
        count(*) FILTER (earlier_failures > 0) AS calls_after_failure
    FROM calls LEFT JOIN processed USING (run_id)
    GROUP BY run_id
), counted AS (
    SELECT run_id, started_at, ended_at,
        (SELECT count(*) FROM spans other
            WHERE other.run_id != own.run_id
                AND other.started_at <= own.ended_at AND other.ended_at >= own.started_at
        ) AS overlapping_runs,
        failed_calls, calls_after_failure,
        (SELECT count(*) FROM log_entries
            WHERE metric = 'worker_message_error_count' AND logged_at BETWEEN started_at AND ended_at
        ) AS worker_errors,
        (SELECT count(*) FROM log_entries
            WHERE is_push AND http_request.status >= 500 AND logged_at BETWEEN started_at AND ended_at
        ) AS server_errors
    FROM spans own
)
SELECT *,
    overlapping_runs + failed_calls + calls_after_failure + worker_errors + server_errors = 0 AS safe
FROM counted
