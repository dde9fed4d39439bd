-- uses: deliveries
SELECT event_id, symbol, price, quantity, event_timestamp, arrived_at, source_topic
FROM deliveries
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_no) = 1
