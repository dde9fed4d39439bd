-- uses: served_events
SELECT * FROM served_events WHERE position BETWEEN 101 AND 200
