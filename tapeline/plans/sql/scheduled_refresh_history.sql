-- uses: trades
WITH seen AS (
    SELECT symbol, minute_start, floor(epoch(ingested_at) / 900)::BIGINT + 1 AS slot,
        min(slot) OVER (PARTITION BY symbol, minute_start) AS first_slot
    FROM trades
), schedule AS (
    SELECT unnest(range(min(slot), max(slot) + 1)) AS slot FROM seen
), refreshes AS (
    SELECT to_timestamp(slot * 900) AS refresh_at, count(symbol) AS new_events,
        count(DISTINCT (symbol, minute_start)) FILTER (first_slot = slot) AS inserted_groups,
        count(DISTINCT (symbol, minute_start)) FILTER (first_slot < slot) AS revised_groups
    FROM schedule LEFT JOIN seen USING (slot)
    GROUP BY slot
)
SELECT *, (sum(inserted_groups) OVER (ORDER BY refresh_at))::BIGINT AS affected_rows FROM refreshes
