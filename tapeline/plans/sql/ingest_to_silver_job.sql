-- uses: new_trades
WITH stored AS (
    SELECT * FROM market_events
    UNION ALL
    SELECT * EXCLUDE (path, arrival_no)
    FROM new_trades
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_no) = 1
), refreshed AS (
    SELECT symbol, to_timestamp(floor(epoch(event_timestamp) / 60) * 60) AS window_start,
        count(*) AS event_count,
        (((2 * (sum(price) * 100000000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT
            * 0.00000001)::DECIMAL(18, 8) AS avg_price,
        sum(quantity)::DECIMAL(18, 8) AS total_quantity,
        min(event_timestamp) AS first_event_timestamp,
        max(event_timestamp) AS last_event_timestamp
    FROM stored
    GROUP BY ALL
)
SELECT * FROM refreshed
UNION ALL
SELECT * EXCLUDE (updated_at) FROM minute_aggregates ANTI JOIN refreshed USING (symbol, window_start)
