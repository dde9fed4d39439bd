-- uses: deliveries, new_trades
WITH stored AS (
    SELECT symbol, event_timestamp, 0 AS arrival_no FROM market_events
    UNION ALL
    SELECT symbol, event_timestamp, arrival_no
    FROM new_trades
    WHERE path = 'topic'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_no) = 1
), windows AS (
    SELECT min(arrival_no) AS opened_by FROM stored GROUP BY symbol, floor(epoch(event_timestamp) / 60)
), triggers AS (
    SELECT *, row_number() OVER (ORDER BY arrival_no) AS processed
    FROM deliveries
    WHERE path = 'topic' AND fault IS NULL
    QUALIFY processed % 25 = 0
)
SELECT processed, partition_id, record_offset, arrived_at,
    (SELECT count(*) FROM windows WHERE opened_by <= arrival_no) AS affected_rows
FROM triggers
