-- uses: new_trades
SELECT * FROM market_events
UNION ALL
SELECT * EXCLUDE (path, arrival_no)
FROM new_trades
WHERE path = 'push'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_no) = 1
