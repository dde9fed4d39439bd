-- Topic records and push requests with their verdicts, numbered in order of arrival.
-- uses: opened_requests, judged_messages
WITH offered AS (
    SELECT 'topic' AS path, 'market.events.raw' AS source_topic,
        arrived_at, partition_id, record_offset, payload
    FROM topic_records
    UNION ALL BY NAME
    SELECT 'push' AS path, 'market-events-raw' AS source_topic,
        received_at AS arrived_at, request_id, message_id, body, envelope_fault, payload
    FROM opened_requests
)
SELECT o.* EXCLUDE (payload), m.* EXCLUDE (payload, doc, fault),
    coalesce(o.envelope_fault, m.fault) AS fault,
    (epoch_us(arrived_at) - epoch_us(event_timestamp)) / 1e6 AS lag_seconds,
    row_number() OVER (
        ORDER BY arrived_at, path DESC, partition_id, record_offset, request_id
    ) AS arrival_no
FROM offered o JOIN judged_messages m ON o.payload IS NOT DISTINCT FROM m.payload
