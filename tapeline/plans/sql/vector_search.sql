-- uses: usable_probes, searchable_vectors
SELECT probe_id,
    (row_number() OVER (PARTITION BY probe_id ORDER BY distance, embedding_id))::INT AS match_rank,
    embedding_id, event_id, distance
FROM usable_probes, LATERAL (
    SELECT embedding_id, event_id, list_distance(target, embedding) AS distance
    FROM searchable_vectors
    ORDER BY distance, embedding_id
    LIMIT 10
)
