-- uses: deliveries
WITH copies AS (
    SELECT event_id, symbol, price, quantity, event_timestamp, path, arrived_at
    FROM deliveries
    WHERE fault IS NULL
    UNION ALL
    SELECT event_id, symbol, price, quantity, event_timestamp, 'stored', NULL FROM market_events
)
SELECT event_id,
    count(*) FILTER (path = 'topic') AS topic_deliveries,
    count(*) FILTER (path = 'push') AS push_deliveries,
    bool_or(path = 'stored') AS already_stored,
    count(DISTINCT (symbol, price, quantity, event_timestamp)) AS versions,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM copies
GROUP BY event_id
HAVING count(*) > 1
