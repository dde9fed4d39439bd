-- uses: searchable_vectors
SELECT symbol, timezone('UTC', event_timestamp)::DATE AS trade_date, count(*) AS event_count,
    count(*) FILTER (is_embedded) AS embedded_count, count(*) FILTER (NOT is_embedded) AS pending_count,
    min(ingested_at) FILTER (NOT is_embedded) AS oldest_pending_at
FROM (SELECT *, event_id IN (SELECT event_id FROM searchable_vectors) AS is_embedded FROM market_events)
GROUP BY ALL
