WITH days AS (
    SELECT symbol, timezone('UTC', window_start)::DATE AS trade_date, count(*) AS active_minutes,
        sum(event_count)::BIGINT AS events,
        sum((avg_price::DECIMAL(38, 8) * 100000000)::HUGEINT * event_count) AS price_units,
        sum(total_quantity) AS total_quantity,
        min(first_event_timestamp) AS first_event_timestamp,
        max(last_event_timestamp) AS last_event_timestamp
    FROM minute_aggregates
    GROUP BY ALL
)
SELECT symbol, trade_date, active_minutes, events AS event_count,
    (((2 * price_units + sign(price_units) * abs(events)) // nullif(2 * events, 0))::BIGINT
        * 0.00000001)::DECIMAL(18, 8) AS avg_price,
    total_quantity, first_event_timestamp, last_event_timestamp
FROM days
