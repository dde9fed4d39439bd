SELECT timezone('UTC', event_timestamp)::DATE AS event_date, source_topic, count(*) AS event_count,
    count(DISTINCT symbol) AS symbol_count, sum(quantity) AS total_quantity,
    sum(strlen(raw_payload))::BIGINT AS payload_bytes, max(ingested_at) AS last_ingested_at
FROM market_events
GROUP BY ALL
