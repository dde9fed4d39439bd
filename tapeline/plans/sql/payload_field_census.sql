WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_payload) AND regexp_matches(raw_payload, '^\s*\{')
        THEN raw_payload::JSON END AS doc
    FROM market_events
)
SELECT source_topic, member.key AS field_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS event_count, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
    member.key IN (
        'schema_version', 'event_id', 'symbol', 'event_type', 'price', 'quantity', 'event_timestamp'
    ) AS in_contract
FROM objects, json_each(doc) AS member
GROUP BY ALL
