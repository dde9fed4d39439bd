-- The non-blank lines of sound runs, with the checks that each fails.
-- uses: runs, judged_messages
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS position
    FROM batch_lines JOIN runs USING (run_id)
    WHERE bad_arguments = 0 AND NOT regexp_full_match(line_text, '[[:space:]]*')
)
SELECT run_id, line_no, position, m.* EXCLUDE (payload),
    CASE WHEN json_type(doc) = 'OBJECT' THEN coalesce(event_id, '') END AS line_id,
    CASE WHEN line_id IS NULL THEN [fault] ELSE [name FOR name IN [
        if(line_id = prefix || printf('%05d', position), NULL, 'wrong_id'),
        if((doc -> '$.schema_version')::VARCHAR = '"1.0"', NULL, 'wrong_version'),
        if((doc -> '$.event_type')::VARCHAR = '"trade"', NULL, 'wrong_type'),
        if(symbol IN ('BTCUSDT', 'ETHUSDT', 'SOLUSDT'), NULL, 'wrong_symbol'),
        if((doc -> '$.event_timestamp')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}'),
            NULL, 'no_timestamp'),
        if(fault = 'contract', 'contract', NULL)
    ] IF name IS NOT NULL] END AS failed
FROM numbered JOIN judged_messages m ON encode(line_text) = m.payload
