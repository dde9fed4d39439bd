-- The expected id at every position of every sound run.
-- uses: runs
SELECT run_id, position, prefix || printf('%05d', position) AS event_id
FROM (SELECT *, unnest(range(1, expected_size + 1)) AS position FROM runs WHERE bad_arguments = 0)
