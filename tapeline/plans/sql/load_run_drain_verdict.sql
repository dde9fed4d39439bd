-- uses: run_events
WITH events AS (
    SELECT *, max(published_at) OVER (PARTITION BY run_id) AS publish_done_at,
        (
            SELECT count(*) FROM run_events waiting
            WHERE waiting.run_id = e.run_id AND waiting.published_at <= e.published_at
                AND coalesce(waiting.processed_at > e.published_at, true)
        ) AS backlog
    FROM run_events e
)
SELECT run_id, publish_done_at, max(backlog) AS peak_backlog,
    count(*) - count(processed_at) AS final_backlog,
    if(final_backlog = 0, max(processed_at), NULL) AS drained_at,
    CASE
        WHEN arg_max(backlog, published_at) > 0 AND count(*) FILTER (
            processed_at > publish_done_at AND processed_at <= publish_done_at + INTERVAL 300 SECOND
        ) = 0 THEN 'stalled'
        WHEN final_backlog > 0 THEN 'undrained'
        ELSE 'drained'
    END AS verdict
FROM events
GROUP BY run_id, publish_done_at
