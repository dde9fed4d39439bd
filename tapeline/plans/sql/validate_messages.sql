-- uses: deliveries
SELECT partition_id, record_offset, fault,
    if(fault = 'contract', broken_fields, NULL) AS broken_fields,
    if(fault IS NULL, '1.0', NULL) AS schema_version,
    if(fault IS NULL, event_id, NULL) AS event_id,
    if(fault IS NULL, symbol, NULL) AS symbol,
    if(fault IS NULL, 'trade', NULL) AS event_type,
    if(fault IS NULL, price, NULL) AS price,
    if(fault IS NULL, quantity, NULL) AS quantity,
    if(fault IS NULL, event_timestamp, NULL) AS event_timestamp
FROM deliveries
WHERE path = 'topic'
