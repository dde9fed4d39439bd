-- Push requests as the numbered attempts at their message.
-- uses: deliveries
SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY arrival_no) AS attempt_no
FROM deliveries
WHERE message_id IS NOT NULL
