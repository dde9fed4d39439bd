-- uses: attempts
WITH messages AS (
    SELECT message_id, count(*) AS attempts, count(fault) AS failures,
        min(arrived_at) FILTER (fault IS NULL AND attempt_no <= 5) AS acknowledged_at,
        min(arrived_at) FILTER (attempt_no = 5) AS fifth_at
    FROM attempts
    GROUP BY message_id
)
SELECT message_id,
    CASE
        WHEN acknowledged_at IS NOT NULL THEN 'acknowledged'
        WHEN fifth_at IS NOT NULL THEN 'dead_letter'
        ELSE 'retrying'
    END AS state,
    coalesce(acknowledged_at, fifth_at) AS settled_at, attempts, failures
FROM messages
