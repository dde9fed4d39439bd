-- Offered vectors that have content, 384 finite elements and a stored trade.
SELECT embedding_id, event_id, embedding::DOUBLE[] AS embedding, symbol, price, event_timestamp
FROM embedding_feed JOIN market_events USING (event_id)
WHERE content IS NOT NULL AND len(embedding) = 384
    AND len([x FOR x IN embedding IF isfinite(x)]) = 384
