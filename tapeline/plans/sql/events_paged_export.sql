-- uses: served_events
SELECT (position - 1) // 100 + 1 AS page_no, * REPLACE ((position - 1) % 100 + 1 AS position)
FROM served_events
