-- uses: actual_minutes
WITH refreshed AS (
    SELECT * FROM actual_minutes
    UNION ALL
    SELECT * EXCLUDE (updated_at)
    FROM minute_aggregates ANTI JOIN actual_minutes USING (symbol, window_start)
), weeks AS (
    SELECT symbol, date_trunc('week', timezone('UTC', window_start))::DATE AS week_start,
        count(DISTINCT timezone('UTC', window_start)::DATE) AS active_days,
        count(*) AS active_minutes, sum(event_count)::BIGINT AS events,
        sum((avg_price::DECIMAL(38, 8) * 100000000)::HUGEINT * event_count) AS price_units,
        sum(total_quantity) AS total_quantity
    FROM refreshed
    GROUP BY ALL
)
SELECT symbol, week_start, active_days, active_minutes, events AS event_count,
    (((2 * price_units + sign(price_units) * abs(events)) // nullif(2 * events, 0))::BIGINT
        * 0.00000001)::DECIMAL(18, 8) AS avg_price,
    total_quantity
FROM weeks
