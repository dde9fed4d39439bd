-- uses: deliveries, new_trades
WITH records AS (
    SELECT *, if(arrived_at < TIMESTAMPTZ '2026-03-12 00:00:00+00', 1, 2) AS first_run,
        arrival_no IN (SELECT min(arrival_no) FROM new_trades WHERE path = 'topic' GROUP BY event_id)
            AS wins
    FROM deliveries
    WHERE path = 'topic'
)
SELECT run_no, partition_id, count(*) AS records_read,
    count(*) FILTER (fault IS NULL) AS processed, count(fault) AS rejected,
    count(*) FILTER (wins AND first_run = run_no) AS inserted
FROM records JOIN (VALUES (1), (2)) AS consumer_runs (run_no) ON first_run <= run_no
GROUP BY ALL
