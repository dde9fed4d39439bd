SELECT embedding_id, event_id,
    CASE
        WHEN event_id IS NULL OR content IS NULL THEN 'missing_field'
        WHEN ingested_at IS NULL THEN 'unknown_event'
        WHEN len(embedding) != 384 THEN 'bad_length'
        WHEN len([x FOR x IN embedding IF isfinite(x)]) != 384 THEN 'bad_element'
        ELSE 'stored'
    END AS outcome,
    outcome = 'stored' AND embedding IS NOT NULL AS searchable
FROM embedding_feed LEFT JOIN market_events USING (event_id)
