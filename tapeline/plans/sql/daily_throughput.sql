WITH minutes AS (
    SELECT source_topic, to_timestamp(floor(epoch(ingested_at) / 60) * 60) AS minute_start,
        count(*) AS events
    FROM market_events
    GROUP BY ALL
)
SELECT timezone('UTC', minute_start)::DATE AS ingest_date, source_topic,
    sum(events)::BIGINT AS event_count, sum(events) / 86400 AS events_per_second,
    count(*) AS active_minutes,
    first(minute_start ORDER BY events DESC, minute_start) AS peak_minute,
    max(events) AS peak_minute_events
FROM minutes
GROUP BY ALL
