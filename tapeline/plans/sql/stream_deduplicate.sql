-- uses: deliveries
WITH RECURSIVE copies AS (
    SELECT * FROM deliveries WHERE path = 'topic' AND fault IS NULL
), passed AS (
    SELECT event_id, min(arrival_no) AS arrival_no, min(arrived_at) AS passed_at
    FROM copies
    GROUP BY event_id
    UNION ALL
    SELECT event_id, min(copies.arrival_no), min(arrived_at)
    FROM passed JOIN copies USING (event_id)
    WHERE arrived_at > passed_at + INTERVAL 600 SECOND
    GROUP BY event_id
)
SELECT partition_id, record_offset, arrived_at, event_id, symbol, price, quantity, event_timestamp
FROM copies SEMI JOIN passed USING (arrival_no)
