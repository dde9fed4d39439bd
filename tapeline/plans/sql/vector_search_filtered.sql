-- uses: usable_probes, searchable_vectors
WITH candidates AS (
    SELECT probe_id, event_id, min(list_distance(target, embedding)) AS distance,
        symbol, price, event_timestamp
    FROM usable_probes JOIN searchable_vectors ON coalesce(wanted_symbol = symbol, true)
    GROUP BY ALL
)
SELECT probe_id,
    (row_number() OVER (PARTITION BY probe_id ORDER BY distance, event_id))::INT AS match_rank,
    * EXCLUDE (probe_id)
FROM candidates
QUALIFY match_rank <= 5
