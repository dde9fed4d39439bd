-- Probes whose vector has 384 finite elements.
SELECT probe_id, symbol AS wanted_symbol, embedding::DOUBLE[] AS target
FROM search_probes
WHERE len(embedding) = 384 AND len([x FOR x IN embedding IF isfinite(x)]) = 384
