-- uses: runs, checked_lines
WITH files AS (
    SELECT *, run_id IN (SELECT run_id FROM batch_lines) AS has_file,
        (SELECT count(*) FROM checked_lines c WHERE c.run_id = runs.run_id) AS observed
    FROM runs
), failures AS (
    SELECT *, unnest(failed) AS check_name FROM checked_lines JOIN runs USING (run_id)
), repeats AS (
    SELECT run_id, line_id FROM checked_lines GROUP BY ALL HAVING count(line_id) > 1
), listed (run_id, section, position, place, check_name, expected, found) AS (
    SELECT run_id, 1, NULL::BIGINT, 0, 'bad_size', '100,1000,5000', expected_size::VARCHAR
    FROM files WHERE expected_size NOT IN (100, 1000, 5000)
    UNION ALL
    SELECT run_id, 2, NULL, 0, 'bad_prefix_timestamp', 'YYYYMMDDHHMMSS', prefix_timestamp
    FROM files WHERE NOT regexp_full_match(prefix_timestamp, '[0-9]{14}')
    UNION ALL
    SELECT run_id, 3, NULL, 0, 'no_file', file_name, NULL
    FROM files WHERE bad_arguments = 0 AND NOT has_file
    UNION ALL
    SELECT run_id, 4, NULL, 0, 'wrong_count', expected_size::VARCHAR, observed::VARCHAR
    FROM files WHERE bad_arguments = 0 AND has_file AND observed != expected_size
    UNION ALL
    SELECT run_id, if(line_id IS NULL, 5, 6), position, list_position(failed, check_name), check_name,
        CASE check_name
            WHEN 'wrong_id' THEN prefix || printf('%05d', position)
            WHEN 'wrong_version' THEN '1.0'
            WHEN 'wrong_type' THEN 'trade'
            WHEN 'wrong_symbol' THEN 'BTCUSDT,ETHUSDT,SOLUSDT'
        END,
        CASE check_name
            WHEN 'wrong_id' THEN line_id
            WHEN 'wrong_version' THEN doc ->> '$.schema_version'
            WHEN 'wrong_type' THEN doc ->> '$.event_type'
            WHEN 'wrong_symbol' THEN doc ->> '$.symbol'
            WHEN 'contract' THEN broken_fields
        END
    FROM failures
    UNION ALL
    SELECT run_id, 7, NULL, 0, 'duplicate_ids', NULL, string_agg(line_id, ',' ORDER BY line_id)
    FROM repeats GROUP BY run_id
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY section, position, place) AS error_no,
    check_name, position, expected, found,
    concat_ws(': ', 'line ' || position, check_name, nullif(
        concat_ws(', ', 'expected "' || expected || '"', 'found "' || found || '"'), '')) AS message
FROM listed
