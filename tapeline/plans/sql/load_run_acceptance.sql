-- uses: runs, log_entries
WITH own AS (
    SELECT run_id, expected_size, prefix, count(DISTINCT message_id) AS acknowledged,
        floor(epoch(min(published_at)) / 60) AS first_minute,
        floor(epoch(max(published_at)) / 60) AS last_receipt_minute
    FROM runs JOIN publish_receipts USING (run_id)
    GROUP BY ALL
), logged AS (
    SELECT own.*, count(DISTINCT event_id) FILTER (status = 'ok') AS ok_events,
        count(*) FILTER (status = 'error') AS error_lines,
        max(minute_no) FILTER (status = 'ok') AS last_ok_minute
    FROM own LEFT JOIN log_entries ON source = 'worker' AND starts_with(event_id, prefix)
    GROUP BY ALL
), evidence AS (
    SELECT logged.*, count(*) FILTER (source = 'worker') AS counter_sum,
        count(*) FILTER (source = 'refresh') AS refresh_ok
    FROM logged LEFT JOIN log_entries ON status = 'ok'
        AND minute_no BETWEEN first_minute AND greatest(last_receipt_minute, last_ok_minute) + 15
    GROUP BY ALL
), criteria AS (
    SELECT run_id,
        unnest(['acknowledged', 'ok_events', 'error_lines', 'counter_sum', 'stored_events', 'refresh_ok'])
            AS criterion,
        unnest([expected_size, expected_size, 0, expected_size, 1, 1]) AS required,
        unnest([
            acknowledged, ok_events, error_lines, counter_sum,
            (SELECT count(*) FROM market_events WHERE starts_with(event_id, prefix)), refresh_ok
        ]) AS observed,
        unnest([false, false, false, true, true, true]) AS may_exceed
    FROM evidence
)
SELECT run_id, criterion, required, observed,
    observed = required OR (may_exceed AND observed > required) AS met,
    bool_and(met) OVER (PARTITION BY run_id) AS accepted
FROM criteria
