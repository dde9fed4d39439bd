-- uses: runs
SELECT run_id, file_name, expected_size, prefix, expected_size AS observed_count,
    prefix || '00001' AS first_event_id, prefix || printf('%05d', expected_size) AS last_event_id,
    expected_size AS unique_event_ids, 'BTCUSDT,ETHUSDT,SOLUSDT' AS symbols,
    'passed' AS worker_contract_validation, 0::BIGINT AS error_count, 'ok' AS status
FROM runs
WHERE bad_arguments = 0
UNION ALL
SELECT run_id, file_name, expected_size, prefix, 0, '', '', 0, '', 'failed', bad_arguments, 'error'
FROM runs
WHERE bad_arguments > 0
