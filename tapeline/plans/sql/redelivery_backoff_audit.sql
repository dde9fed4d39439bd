-- uses: attempts
WITH history AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER message)) / 1e6 AS gap_seconds,
        min(attempt_no) FILTER (fault IS NULL) OVER message AS first_valid
    FROM attempts
    WINDOW message AS (PARTITION BY message_id ORDER BY attempt_no)
)
SELECT request_id, message_id, attempt_no, gap_seconds,
    CASE
        WHEN first_valid < attempt_no THEN 'after_ack'
        WHEN attempt_no > 5 THEN 'over_limit'
        WHEN gap_seconds < 10 THEN 'too_early'
        WHEN gap_seconds > 60 THEN 'too_late'
        ELSE 'on_schedule'
    END AS verdict
FROM history
WHERE attempt_no > 1
