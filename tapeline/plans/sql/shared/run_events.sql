-- When each event of a run was first published, and first processed after that.
-- uses: log_entries
WITH published AS (
    SELECT run_id, event_id, min(published_at) AS published_at
    FROM publish_receipts
    WHERE run_id IS NOT NULL AND message_id IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, p.event_id, published_at, min(logged_at) AS processed_at
FROM published p LEFT JOIN log_entries l
    ON l.event_id = p.event_id AND metric = 'worker_message_processed_count' AND logged_at >= published_at
GROUP BY ALL
