-- uses: served_events
SELECT * REPLACE (row_number() OVER (ORDER BY position) AS position)
FROM served_events
WHERE (ingested_at, event_id) < (TIMESTAMPTZ '2026-03-05 12:00:00+00', '8')
ORDER BY position
LIMIT 100
