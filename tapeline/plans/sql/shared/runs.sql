-- Load runs with their id prefix and their number of unsound arguments.
SELECT *, 'loadtest-' || expected_size || '-' || prefix_timestamp || '-' AS prefix,
    (expected_size NOT IN (100, 1000, 5000))::INT
        + (NOT regexp_full_match(prefix_timestamp, '[0-9]{14}'))::INT AS bad_arguments
FROM load_runs
