-- uses: runs, checked_lines
WITH files AS (
    SELECT *, bad_arguments = 0 AND run_id IN (SELECT run_id FROM batch_lines) AS is_read FROM runs
)
SELECT run_id, file_name, expected_size, prefix, count(position) AS observed_count,
    coalesce(first(line_id ORDER BY position), '') AS first_event_id,
    coalesce(last(line_id ORDER BY position), '') AS last_event_id,
    count(DISTINCT line_id) AS unique_event_ids,
    coalesce(string_agg(DISTINCT symbol, ',' ORDER BY symbol)
        FILTER (symbol IN ('BTCUSDT', 'ETHUSDT', 'SOLUSDT')), '') AS symbols,
    if(is_read AND count(*) FILTER (fault = 'contract') = 0, 'passed', 'failed')
        AS worker_contract_validation,
    if(
        is_read,
        coalesce(sum(len(failed)), 0) + (observed_count != expected_size)::INT
            + (count(line_id) > unique_event_ids)::INT,
        greatest(bad_arguments, 1)
    )::BIGINT AS error_count,
    if(error_count = 0, 'ok', 'error') AS status
FROM files LEFT JOIN checked_lines USING (run_id)
GROUP BY run_id, file_name, expected_size, prefix, is_read, bad_arguments
